SELECT month, channel, province, orders, revenue, avg_ticket, net_revenue, tax, shipping, active_users, sessions,
       responses, promoters, passives, detractors, nps
FROM selections
LEFT JOIN sales_cells USING (month, channel, province)
LEFT JOIN (FROM user_cells WHERE source = 'All') USING (month)
LEFT JOIN nps_cells USING (month, channel)
