SELECT 'subtotal_mismatch' AS check_name, count(*) AS row_count
FROM (SELECT order_id FROM loaded_items GROUP BY order_id, subtotal HAVING abs(subtotal - sum(line_total)) > 0.01)
UNION ALL
SELECT 'total_mismatch', count(*) FROM loaded_orders
WHERE abs(subtotal + tax_amount + shipping_fee - total_amount) > 0.01
UNION ALL SELECT 'orders_without_store', count(*) FROM loaded_orders ANTI JOIN store USING (store_id)
UNION ALL SELECT 'sessions_without_customer', count(*) FROM loaded_sessions ANTI JOIN accounts USING (customer_id)
UNION ALL SELECT 'answers_without_customer', count(*) FROM loaded_answers ANTI JOIN accounts USING (customer_id)
