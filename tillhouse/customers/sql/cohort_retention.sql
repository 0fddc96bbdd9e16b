WITH starts AS (SELECT customer_id, min(month) AS cohort FROM sales SEMI JOIN accounts USING (customer_id) GROUP BY ALL)
SELECT cohort, (row_number() OVER (PARTITION BY cohort ORDER BY months.month) - 1)::INT AS months_since,
       count(DISTINCT starts.customer_id) AS cohort_size, count(DISTINCT sales.customer_id) AS buyers,
       ifnull(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue,
       100 * count(DISTINCT sales.customer_id) / count(DISTINCT starts.customer_id) AS retention_pct
FROM starts JOIN months ON months.month >= cohort
LEFT JOIN sales ON sales.customer_id = starts.customer_id AND sales.month = months.month
GROUP BY cohort, months.month
