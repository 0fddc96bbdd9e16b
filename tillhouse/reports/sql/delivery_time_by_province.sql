SELECT province, round(10 * sum(transit_seconds) / (86400 * count(transit_seconds))) / 10 AS avg_days,
       count(*) AS shipments
FROM loaded_shipments WHERE status = 'DELIVERED' GROUP BY province
