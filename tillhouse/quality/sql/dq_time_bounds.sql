SELECT 'not_after_snapshot' AS rule, * FROM (
    SELECT 'customer_account.created_at', customer_id, created_at FROM accounts
    UNION ALL SELECT 'address.created_at', address_id, created_at FROM addresses
    UNION ALL SELECT 'sales_order.order_date', order_id, order_date FROM all_orders
    UNION ALL SELECT 'payment.paid_at', payment_id, paid_at FROM all_payments
    UNION ALL SELECT 'shipment.shipped_at', shipment_id, shipped_at FROM all_shipments
    UNION ALL SELECT 'shipment.delivered_at', shipment_id, delivered_at FROM all_shipments
    UNION ALL SELECT 'web_session.started_at', session_id, started_at FROM all_sessions
    UNION ALL SELECT 'web_session.ended_at', session_id, ended_at FROM all_sessions
    UNION ALL SELECT 'nps_response.responded_at', nps_id, responded_at FROM all_answers
) AS times(field, offender, value)
WHERE value >= TIMESTAMP '2025-10-01'
UNION ALL SELECT 'order_in_period', 'sales_order.order_date', order_id, order_date FROM all_orders
          WHERE order_date::DATE NOT IN (SELECT date FROM days)
UNION ALL SELECT 'store_hours', 'sales_order.order_date', order_id, order_date FROM all_orders
          WHERE channel = 'OFFLINE' AND (dayname(order_date) = 'Sunday'
                                         OR strftime(order_date, '%m-%d') IN ('01-01', '05-01', '12-25')
                                         OR order_date::TIME NOT BETWEEN '10:00:00' AND '20:59:59')
UNION ALL SELECT 'session_order', 'web_session.ended_at', session_id, ended_at
          FROM all_sessions WHERE ended_at < started_at
