SELECT customer_id, ifnull(orders, 0) AS orders, ifnull(online_orders, 0) AS online_orders,
       ifnull(revenue, 0)::DECIMAL(22, 2) AS revenue,
       first_sale_at, last_sale_at, top_product_id, ifnull(sessions, 0) AS sessions, last_session_at, latest_score
FROM accounts
LEFT JOIN (
    SELECT customer_id, count(*) AS orders, count(*) FILTER (channel = 'ONLINE') AS online_orders,
           sum(total_amount) AS revenue, min(order_date) AS first_sale_at, max(order_date) AS last_sale_at
    FROM sales GROUP BY customer_id
) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, product_id AS top_product_id FROM sold_items GROUP BY customer_id, product_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(line_total) DESC, product_id) = 1
) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(*) AS sessions, max(started_at) AS last_session_at
    FROM loaded_sessions GROUP BY customer_id
) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, first(score ORDER BY responded_at DESC, nps_id DESC) AS latest_score
    FROM loaded_answers GROUP BY customer_id
) USING (customer_id)
