SELECT 'max_one_shipment' AS rule, order_id AS offender FROM all_shipments GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'paid_online_ships', order_id FROM all_orders ANTI JOIN shipment USING (order_id)
          WHERE channel = 'ONLINE' AND status IN ('PAID', 'FULFILLED', 'REFUNDED')
UNION ALL SELECT 'shipment_fields', shipment_id FROM all_shipments AS s LEFT JOIN first_payments USING (order_id)
          WHERE (s.status IN ('READY', 'CANCELLED') AND coalesce(shipped_at, delivered_at) IS NOT NULL)
             OR (s.status = 'SHIPPED' AND (shipped_at IS NULL OR delivered_at IS NOT NULL))
             OR (s.status = 'DELIVERED' AND (shipped_at IS NULL OR delivered_at IS NULL))
             OR (ifnull(tracking_number, '') = '') != (shipped_at IS NULL)
             OR shipped_at < paid_at OR delivered_at <= shipped_at
