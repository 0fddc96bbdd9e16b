SELECT month, product, round_even(month_revenue, 0)::BIGINT AS item_revenue, month_rank
FROM product_months ORDER BY month DESC, month_rank, product LIMIT 6
