SELECT 'domain:' || field AS rule, row_id, offender FROM (
    SELECT 'customer_account.status', customer_id, status, ['A', 'I'] FROM accounts
    UNION ALL SELECT 'product.status', product_id, status, ['A', 'I'] FROM product
    UNION ALL SELECT 'sales_order.status', order_id, status, (SELECT list(status) FROM statuses) FROM all_orders
    UNION ALL SELECT 'sales_order.channel', order_id, channel, ['ONLINE', 'OFFLINE'] FROM all_orders
    UNION ALL SELECT 'nps_response.channel', nps_id, channel, ['ONLINE', 'OFFLINE'] FROM all_answers
    UNION ALL SELECT 'sales_order.currency_code', order_id, currency_code, ['ARS'] FROM all_orders
    UNION ALL SELECT 'address.country_code', address_id, country_code, ['AR'] FROM addresses
    UNION ALL SELECT 'payment.method', payment_id, method, ['CARD', 'CASH', 'GATEWAY', 'TRANSFER'] FROM all_payments
    UNION ALL SELECT 'payment.status', payment_id, status, ['PENDING', 'PAID', 'FAILED', 'REFUNDED'] FROM all_payments
    UNION ALL SELECT 'shipment.status', shipment_id, status, ['READY', 'SHIPPED', 'DELIVERED', 'CANCELLED']
              FROM all_shipments
) AS codes(field, row_id, offender, allowed)
WHERE list_contains(allowed, offender) IS NOT TRUE
UNION ALL SELECT 'score_range', nps_id, nps_id::VARCHAR FROM all_answers WHERE score < 0 OR score > 10
UNION ALL SELECT 'positive_quantity', order_item_id, order_item_id::VARCHAR FROM all_items WHERE quantity < 1
UNION ALL SELECT 'ascii_email', customer_id, email FROM accounts WHERE regexp_matches(email, '[^[:ascii:]]')
