SELECT 'order_after_signup' AS rule, order_id AS offender, 'customer' AS role
FROM all_orders JOIN accounts USING (customer_id) WHERE order_date < created_at
UNION ALL SELECT 'session_after_signup', session_id, 'customer'
          FROM all_sessions JOIN accounts USING (customer_id) WHERE started_at < created_at
UNION ALL SELECT 'inactive_no_orders', customer_id, 'customer' FROM accounts
          WHERE status = 'I' AND customer_id IN (SELECT customer_id FROM sales_order WHERE order_date >= '2025-07-03')
UNION ALL SELECT 'address_before_order', order_id, 'billing'
          FROM all_orders JOIN addresses ON address_id = billing_address_id WHERE order_date < created_at
UNION ALL SELECT 'address_before_order', order_id, 'shipping'
          FROM all_orders JOIN addresses ON address_id = shipping_address_id WHERE order_date < created_at
