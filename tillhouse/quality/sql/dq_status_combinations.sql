SELECT 'state_combination' AS rule, order_id AS offender, o.status AS order_status, p.status AS payment_status,
       s.status AS shipment_status
FROM all_orders AS o JOIN first_payments AS p USING (order_id) LEFT JOIN first_shipments AS s USING (order_id)
WHERE o.status IS NULL OR concat_ws('/', o.status, p.status, s.status) NOT IN (
    'CREATED/PENDING', 'CANCELLED/FAILED', 'CANCELLED/REFUNDED/CANCELLED', 'PAID/PAID/READY', 'PAID/PAID/SHIPPED',
    'FULFILLED/PAID/DELIVERED', 'FULFILLED/PAID', 'REFUNDED/REFUNDED/DELIVERED', 'REFUNDED/REFUNDED'
)
