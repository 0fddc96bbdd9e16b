SELECT month, product, month_units::BIGINT AS units, month_revenue::DECIMAL(22, 2) AS item_revenue, month_rank
FROM product_months
