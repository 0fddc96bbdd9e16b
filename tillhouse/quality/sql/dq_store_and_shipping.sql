WITH carried AS (
    FROM all_orders AS o SEMI JOIN store ON o.store_id = store.store_id AND shipping_address_id = address_id
)
SELECT 'store_matches_channel' AS rule, order_id AS offender FROM all_orders
WHERE if(channel = 'ONLINE', store_id IS NOT NULL, store_id IS NULL)
UNION ALL SELECT 'carry_out', order_id
          FROM carried WHERE shipping_fee != 0 OR order_id IN (SELECT order_id FROM shipment)
UNION ALL SELECT 'online_not_to_store', order_id FROM all_orders SEMI JOIN store ON shipping_address_id = address_id
          WHERE channel = 'ONLINE'
UNION ALL SELECT 'shipping_fee', order_id
          FROM all_orders ANTI JOIN carried USING (order_id) JOIN destinations USING (shipping_address_id)
          WHERE shipping_fee != 0 AND (shipping_fee != shipping_tariff OR subtotal >= 45000)
