SELECT month, channel, province, product, category, sum(quantity)::BIGINT AS units,
       sum(line_total)::DOUBLE AS item_revenue, any_value(month_rank) AS month_rank
FROM sold_items JOIN product_months USING (month, product)
GROUP BY month, channel, province, product, category
