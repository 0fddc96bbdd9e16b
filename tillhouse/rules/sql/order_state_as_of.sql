WITH known AS (
    SELECT order_id, shipment_id, tracking_number, s.status = 'CANCELLED' AS called_off,
           p.paid_at IS NULL AS never_paid,
           reversed_at < '2025-07-01' AS reversed, if(p.paid_at < '2025-07-01', p.paid_at, NULL) AS paid,
           if(shipped_at < '2025-07-01' AND paid IS NOT NULL, shipped_at, NULL) AS shipped,
           if(delivered_at < '2025-07-01' AND paid IS NOT NULL, delivered_at, NULL) AS delivered
    FROM all_orders JOIN first_payments AS p USING (order_id) LEFT JOIN first_shipments AS s USING (order_id)
    WHERE order_date < '2025-07-01'
)
SELECT order_id,
       CASE WHEN paid IS NULL THEN if(reversed AND never_paid, 'CANCELLED', 'CREATED')
            WHEN reversed THEN if(called_off, 'CANCELLED', 'REFUNDED')
            ELSE if(shipment_id IS NULL OR delivered IS NOT NULL, 'FULFILLED', 'PAID') END AS order_status,
       CASE WHEN paid IS NULL THEN if(reversed AND never_paid, 'FAILED', 'PENDING')
            ELSE if(reversed, 'REFUNDED', 'PAID') END AS payment_status,
       CASE WHEN shipment_id IS NULL OR paid IS NULL THEN NULL WHEN reversed AND called_off THEN 'CANCELLED'
            WHEN delivered IS NOT NULL THEN 'DELIVERED'
            ELSE if(shipped IS NULL, 'READY', 'SHIPPED') END AS shipment_status,
       paid AS paid_at, shipped AS shipped_at, delivered AS delivered_at,
       if(shipped IS NULL, NULL, known.tracking_number) AS tracking_number
FROM known
