SELECT month, channel, province, orders, revenue, net_revenue, tax, shipping, avg_ticket FROM sales_cells
