SELECT province, count(*) AS orders, sum(total_amount)::DECIMAL(22, 2) AS revenue, avg(total_amount) AS avg_ticket
FROM sales GROUP BY ALL
