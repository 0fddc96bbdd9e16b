SELECT dimension, member, count(*) AS orders, sum(total_amount)::DECIMAL(22, 2) AS revenue,
       100 * sum(total_amount) / nullif((SELECT sum(total_amount) FROM sales), 0) AS share_pct,
       rank() OVER (PARTITION BY dimension ORDER BY sum(total_amount) DESC) AS rank
FROM (
    SELECT total_amount, unnest(['channel', 'province', 'day_type']) AS dimension,
           unnest([channel, province, if(isodow(date) > 5, 'weekend', 'weekday')]) AS member
    FROM sales
)
GROUP BY dimension, member
