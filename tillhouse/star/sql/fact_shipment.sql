SELECT shipment_id, order_id, date_key, strftime(shipped_at, '%Y%m%d')::INT AS shipped_date_key,
       strftime(delivered_at, '%Y%m%d')::INT AS delivered_date_key, channel_key, store_key, province_key,
       carrier, tracking_number, status, shipped_at, delivered_at, transit_seconds / 86400 AS delivery_days
FROM loaded_shipments
