SELECT month, province, ifnull(max(revenue) FILTER (channel = 'ONLINE'), 0) AS online_revenue,
       ifnull(max(revenue) FILTER (channel = 'OFFLINE'), 0) AS offline_revenue
FROM selections LEFT JOIN sales_cells USING (month, channel, province)
WHERE month != 'All'
GROUP BY month, province
