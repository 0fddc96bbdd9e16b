WITH parcels AS (
    SELECT shipment_id, shipped_at::DATE AS left_on, delivered_at::DATE AS came_on,
           ifnull(list_contains(string_split(goal.hub_cities, ';'), goal.city), false) AS hub,
           CASE WHEN channel = 'OFFLINE' THEN if(origin.province_id = goal.province_id, [1, 2], [2, 4])
                WHEN goal.has_depot THEN if(hub, [1, 2], [2, 3])
                ELSE if(hub, [2, 4], [3, 5]) END AS transit
    FROM all_shipments JOIN all_orders USING (order_id) JOIN destinations AS goal USING (shipping_address_id)
    LEFT JOIN store USING (store_id) LEFT JOIN destinations AS origin ON origin.shipping_address_id = store.address_id
    WHERE shipped_at IS NOT NULL AND channel IN ('ONLINE', 'OFFLINE')
),
windows AS (
    SELECT parcels.*, earliest.date AS earliest_date, latest.date AS latest_date
    FROM parcels JOIN calendar ON calendar.date = left_on
    JOIN business_days AS earliest ON earliest.number = business_days_so_far + transit[1] + delay[1]
    JOIN business_days AS latest ON latest.number = business_days_so_far + transit[2] + delay[2]
)
SELECT shipment_id, earliest_date, latest_date,
       CASE WHEN came_on BETWEEN earliest_date AND latest_date THEN 'on_time' WHEN came_on > latest_date THEN 'late'
            WHEN came_on < earliest_date THEN 'early' END AS verdict
FROM windows
