SELECT month, channel, count(*) AS orders, sum(total_amount)::DECIMAL(22, 2) AS revenue FROM sales GROUP BY ALL
