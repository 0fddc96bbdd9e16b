SELECT 'channel' AS breakdown, month, province AS other_filter, channel AS member, ifnull(revenue, 0) AS value
FROM selections LEFT JOIN sales_cells USING (month, channel, province) WHERE channel != 'All'
UNION ALL
SELECT 'province', month, channel, province, ifnull(revenue, 0)
FROM selections LEFT JOIN sales_cells USING (month, channel, province) WHERE province != 'All'
UNION ALL
SELECT 'source', month, 'All', source, ifnull(active_users, 0)
FROM (SELECT DISTINCT unnest((SELECT list(month) FROM month_choices)) AS month, source FROM user_cells)
LEFT JOIN user_cells USING (month, source) WHERE source != 'All'
