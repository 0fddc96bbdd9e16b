SELECT order_id, customer_id, ifnull(delivered_at::DATE + 7, order_date::DATE + 1) + INTERVAL 10 HOUR AS survey_at,
       ifnull(delivered_at > order_date + INTERVAL 168 HOUR, false) AS is_late
FROM all_orders AS o JOIN first_payments USING (order_id) LEFT JOIN first_shipments USING (order_id)
WHERE paid_at IS NOT NULL AND o.status IS DISTINCT
  FROM 'CANCELLED' AND (shipment_id IS NULL OR delivered_at IS NOT NULL)
