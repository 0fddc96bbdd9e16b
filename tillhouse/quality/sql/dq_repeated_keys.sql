WITH held(rule, value) AS (
    SELECT 'pk:province', province_id::VARCHAR FROM province
    UNION ALL SELECT 'pk:product_category', category_id::VARCHAR FROM product_category
    UNION ALL SELECT 'pk:store', store_id::VARCHAR FROM store
    UNION ALL SELECT 'pk:product', product_id::VARCHAR FROM product
    UNION ALL SELECT 'pk:customer_account', customer_id::VARCHAR FROM customer_account
    UNION ALL SELECT 'pk:address', address_id::VARCHAR FROM address
    UNION ALL SELECT 'pk:sales_order', order_id::VARCHAR FROM sales_order
    UNION ALL SELECT 'pk:sales_order_item', order_item_id::VARCHAR FROM sales_order_item
    UNION ALL SELECT 'pk:payment', payment_id::VARCHAR FROM payment
    UNION ALL SELECT 'pk:shipment', shipment_id::VARCHAR FROM shipment
    UNION ALL SELECT 'pk:web_session', session_id::VARCHAR FROM web_session
    UNION ALL SELECT 'pk:nps_response', nps_id::VARCHAR FROM nps_response
    UNION ALL SELECT 'unique:customer_account.email', nullif(email, '') FROM accounts
    UNION ALL SELECT 'unique:product.sku', nullif(sku, '') FROM product
    UNION ALL SELECT 'unique:province.code', nullif(code, '') FROM province
    UNION ALL SELECT 'one_line_per_product', order_id || ':' || product_id FROM all_items
)
SELECT rule, value AS offender, count(*) AS occurrences
FROM held GROUP BY rule, value HAVING count(*) > 1 OR (value IS NULL AND rule LIKE 'pk:%')
