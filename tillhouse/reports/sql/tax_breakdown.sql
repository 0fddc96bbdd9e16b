SELECT level, member, count(*) AS orders, sum(subtotal)::DECIMAL(22, 2) AS net_revenue,
       sum(tax_amount)::DECIMAL(22, 2) AS tax,
       sum(shipping_fee)::DECIMAL(22, 2) AS shipping, sum(total_amount)::DECIMAL(22, 2) AS revenue,
       sum(subtotal + tax_amount + shipping_fee - total_amount)::DECIMAL(22, 2) AS residual,
       avg(total_amount) AS avg_ticket, avg(subtotal) AS net_ticket, 100 * net_revenue / nullif(revenue, 0) AS net_pct,
       100 * tax / nullif(revenue, 0) AS tax_pct, 100 * shipping / nullif(revenue, 0) AS shipping_pct
FROM (SELECT *, unnest(['total', 'channel', 'month']) AS level, unnest(['All', channel, month]) AS member FROM sales)
GROUP BY level, member
