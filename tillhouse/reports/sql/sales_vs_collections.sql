SELECT *, ifnull(sum(gap) OVER (PARTITION BY method ORDER BY month), 0)::DECIMAL(22, 2) AS running_gap FROM (
    SELECT m.month, method, ifnull(sum(total_amount) FILTER (is_sale AND o.month = m.month), 0)::DECIMAL(22, 2) AS sold,
           ifnull(sum(amount) FILTER (strftime(paid_at, '%Y-%m') = m.month), 0)::DECIMAL(22, 2) AS collected,
           ifnull(sum(amount) FILTER (
               paid_at IS NOT NULL AND strftime(reversed_at, '%Y-%m') = m.month
           ), 0)::DECIMAL(22, 2) AS paid_back,
           ifnull(sold - collected + paid_back, 0)::DECIMAL(22, 2) AS gap
    FROM loaded_orders AS o JOIN months AS m ON true GROUP BY m.month, method
)
