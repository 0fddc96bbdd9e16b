SELECT 'fk:' || field AS rule, row_id, offender FROM (
    SELECT 'address.province_id', address_id, province_id FROM addresses ANTI JOIN province USING (province_id)
    UNION ALL SELECT 'store.address_id', store_id, address_id FROM store ANTI JOIN address USING (address_id)
    UNION ALL SELECT 'sales_order.billing_address_id', order_id, billing_address_id
              FROM all_orders ANTI JOIN address ON address_id = billing_address_id
    UNION ALL SELECT 'sales_order.shipping_address_id', order_id, shipping_address_id
              FROM all_orders ANTI JOIN address ON address_id = shipping_address_id
    UNION ALL SELECT 'product.category_id', product_id, category_id
              FROM product ANTI JOIN product_category USING (category_id)
    UNION ALL SELECT 'product_category.parent_id', category_id, parent_id
              FROM product_category WHERE parent_id NOT IN (SELECT category_id FROM product_category)
    UNION ALL SELECT 'sales_order.customer_id', order_id, customer_id
              FROM all_orders ANTI JOIN accounts USING (customer_id)
    UNION ALL SELECT 'web_session.customer_id', session_id, customer_id
              FROM all_sessions ANTI JOIN accounts USING (customer_id)
    UNION ALL SELECT 'nps_response.customer_id', nps_id, customer_id
              FROM all_answers ANTI JOIN accounts USING (customer_id)
    UNION ALL SELECT 'sales_order.store_id', order_id, store_id FROM all_orders ANTI JOIN store USING (store_id)
    UNION ALL SELECT 'sales_order_item.order_id', order_item_id, order_id
              FROM all_items ANTI JOIN sales_order USING (order_id)
    UNION ALL SELECT 'payment.order_id', payment_id, order_id FROM all_payments ANTI JOIN sales_order USING (order_id)
    UNION ALL SELECT 'shipment.order_id', shipment_id, order_id
              FROM all_shipments ANTI JOIN sales_order USING (order_id)
    UNION ALL SELECT 'sales_order_item.product_id', order_item_id, product_id
              FROM all_items ANTI JOIN product USING (product_id)
) AS orphans(field, row_id, offender)
WHERE offender IS NOT NULL
