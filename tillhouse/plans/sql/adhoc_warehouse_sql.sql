SELECT channel, count(*) AS received_orders, count(is_sale) AS loaded_orders, count(*) FILTER (is_sale) AS sales,
       ifnull(sum(total_amount) FILTER (is_sale), 0)::DOUBLE AS revenue
FROM all_orders LEFT JOIN (SELECT order_id, is_sale FROM loaded_orders) USING (order_id)
GROUP BY channel
