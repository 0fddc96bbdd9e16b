SELECT product, count(*) AS months_sold, count(*) FILTER (month_rank = 1) AS months_at_top,
       min(month_rank) AS best_rank,
       sum(month_units)::BIGINT AS units, sum(month_revenue)::DECIMAL(22, 2) AS item_revenue
FROM product_months GROUP BY product
