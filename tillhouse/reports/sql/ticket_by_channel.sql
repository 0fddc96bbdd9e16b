SELECT channel, count(*) AS orders, avg(total_amount) AS avg_ticket, avg(subtotal) AS net_ticket FROM sales GROUP BY ALL
