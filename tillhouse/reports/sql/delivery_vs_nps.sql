SELECT month, channel, ifnull(deliveries, 0) AS deliveries, avg_delivery_days, ifnull(responses, 0) AS responses, nps
FROM (
    SELECT month, channel, count(*) AS deliveries, avg(transit_seconds) / 86400 AS avg_delivery_days
    FROM loaded_shipments WHERE status = 'DELIVERED' AND transit_seconds IS NOT NULL GROUP BY ALL
)
FULL JOIN (FROM nps_cells WHERE 'All' NOT IN (month, channel)) USING (month, channel)
