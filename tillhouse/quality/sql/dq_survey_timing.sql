SELECT 'survey_timing' AS rule, nps_id AS offender, customer_id, responded_at, first_due
FROM all_answers LEFT JOIN (
    SELECT customer_id, channel, min(if(shipment_id IS NULL, order_date::DATE + 1, delivered_at::DATE + 7)) AS first_due
    FROM all_orders AS o LEFT JOIN first_shipments USING (order_id)
    WHERE o.status IN ('FULFILLED', 'REFUNDED') GROUP BY ALL
) USING (customer_id, channel)
WHERE customer_id IS NOT NULL AND (first_due <= responded_at::DATE) IS NOT TRUE
