SELECT measure, first(month ORDER BY value DESC, month) AS peak_month, max(value) AS peak_value,
       avg(value) AS monthly_mean, peak_value / nullif(monthly_mean, 0) AS peak_ratio
FROM (
    SELECT 'revenue' AS measure, month, sum(total_amount)::DOUBLE AS value FROM sales GROUP BY month
    UNION ALL SELECT 'active_users', month, count(DISTINCT active_user_key) FROM loaded_sessions GROUP BY month
)
GROUP BY measure
