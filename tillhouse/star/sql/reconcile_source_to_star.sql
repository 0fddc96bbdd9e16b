SELECT 'sales_order' AS source_table, count(*) AS source_rows, count(DISTINCT order_id) AS distinct_rows,
       (SELECT count(*) FROM loaded_orders) AS fact_rows,
       (ifnull(sum(total_amount), 0) - (SELECT ifnull(sum(total_amount), 0) FROM loaded_orders))::DECIMAL(22, 2)
           AS amount_gap
FROM sales_order
UNION ALL
SELECT 'sales_order_item', count(*), count(DISTINCT order_item_id), (SELECT count(*) FROM loaded_items),
       (ifnull(sum(line_total), 0) - (SELECT ifnull(sum(line_total), 0) FROM loaded_items))::DECIMAL(22, 2)
FROM sales_order_item
UNION ALL
SELECT 'payment', count(*), count(DISTINCT payment_id), (SELECT count(*) FROM loaded_payments), NULL FROM payment
UNION ALL
SELECT 'shipment', count(*), count(DISTINCT shipment_id), (SELECT count(*) FROM loaded_shipments), NULL FROM shipment
UNION ALL
SELECT 'web_session', count(*), count(DISTINCT session_id), (SELECT count(*) FROM loaded_sessions), NULL
FROM web_session
UNION ALL
SELECT 'nps_response', count(*), count(DISTINCT nps_id), (SELECT count(*) FROM loaded_answers), NULL FROM nps_response
