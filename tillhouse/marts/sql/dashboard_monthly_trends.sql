SELECT channel, province, month, revenue, avg_ticket, active_users, nps
FROM selections
LEFT JOIN sales_cells USING (month, channel, province)
LEFT JOIN (FROM user_cells WHERE source = 'All') USING (month)
LEFT JOIN nps_cells USING (month, channel)
WHERE month != 'All'
