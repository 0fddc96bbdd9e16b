SELECT shipment_id, order_id, paid_at, due.date AS due_date, sent.date AS shipped_date,
       if(sent.date IS NULL, NULL, greatest(sent.business_days_so_far - due.number, 0))::INT AS business_days_late
FROM all_shipments AS s JOIN first_payments USING (order_id)
JOIN calendar AS missed ON missed.date = (paid_at - INTERVAL 13 HOUR)::DATE
JOIN business_days AS due ON due.number = missed.business_days_so_far + 1
LEFT JOIN calendar AS sent ON sent.date = shipped_at::DATE
WHERE s.status != 'CANCELLED'
