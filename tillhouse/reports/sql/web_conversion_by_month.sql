SELECT month, sessions, orders AS online_orders, round(10000 * orders / sessions) / 100 AS conversion_pct
FROM user_cells JOIN sales_cells USING (month)
WHERE month != 'All' AND source = 'All' AND province = 'All' AND channel = 'ONLINE'
