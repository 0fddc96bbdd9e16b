SELECT *, reason IN ('several_payments', 'outside_calendar', 'bad_quantity', 'bad_score') AS breaks_constraint
FROM (
    SELECT 'sales_order' AS source_table, order_id AS row_id, reason FROM judged_orders WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'sales_order_item', order_item_id, CASE
        WHEN order_id NOT IN (SELECT order_id FROM loaded_orders) THEN 'no_order'
        WHEN product_id NOT IN (SELECT product_id FROM product) THEN 'no_product'
        ELSE 'bad_quantity' END
    FROM all_items ANTI JOIN loaded_items USING (order_item_id)
    UNION ALL
    SELECT 'payment', payment_id, if(order_id IN (SELECT order_id FROM loaded_orders), 'outside_calendar', 'no_order')
    FROM all_payments ANTI JOIN loaded_payments USING (payment_id)
    UNION ALL
    SELECT 'shipment', shipment_id, if(order_id IN (SELECT order_id FROM loaded_orders), 'outside_calendar', 'no_order')
    FROM all_shipments ANTI JOIN loaded_shipments USING (shipment_id)
    UNION ALL
    SELECT 'web_session', session_id, 'outside_calendar' FROM all_sessions ANTI JOIN loaded_sessions USING (session_id)
    UNION ALL
    SELECT 'nps_response', nps_id, CASE
        WHEN channel NOT IN ('ONLINE', 'OFFLINE') THEN 'bad_channel'
        WHEN score NOT BETWEEN 0 AND 10 THEN 'bad_score'
        ELSE 'outside_calendar' END
    FROM all_answers ANTI JOIN loaded_answers USING (nps_id)
)
