SELECT ifnull(o.channel, 'All') AS channel, ifnull(o.method, 'All') AS method, count(*) AS orders,
       round(1000 * count(*) FILTER (status = 'CANCELLED') / count(*)) / 10 AS cancelled_pct,
       round(1000 * count(*) FILTER (status = 'REFUNDED') / count(*)) / 10 AS refunded_pct,
       count(*) FILTER (payment_status = 'FAILED') AS failed_payments,
       round(1000 * count(*) FILTER (payment_status = 'FAILED') / count(*)) / 10 AS failed_pct
FROM loaded_orders AS o GROUP BY ROLLUP (o.channel, o.method) HAVING count(*) > 0
