SELECT month, channel, province, orders, revenue, avg_ticket
FROM sales_cells WHERE 'All' NOT IN (month, channel, province)
