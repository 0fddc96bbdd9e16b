SELECT month, channel,
       (row_number() OVER (
           PARTITION BY month, channel ORDER BY nullif(cell.province, 'All') NULLS LAST
       ))::INT AS position,
       if(cell.province = 'All', 'Total', cell.province) AS province, cell.province = 'All' AS is_total,
       orders, net_revenue, tax, shipping, revenue
FROM sales_cells AS cell
