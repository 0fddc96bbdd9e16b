SELECT count(*) AS orders, ifnull(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue, avg(total_amount) AS avg_ticket
FROM sales
