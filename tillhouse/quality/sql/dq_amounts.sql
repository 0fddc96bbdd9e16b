SELECT 'line_total' AS rule, order_item_id AS offender FROM all_items
WHERE abs(quantity * unit_price::DECIMAL(24, 2) - discount_amount - line_total) > 0.01
UNION ALL SELECT 'list_price', order_item_id
          FROM all_items JOIN product USING (product_id) WHERE unit_price != list_price
UNION ALL SELECT 'order_has_items', order_id FROM all_orders ANTI JOIN all_items USING (order_id)
UNION ALL SELECT 'subtotal', order_id FROM all_orders LEFT JOIN all_items USING (order_id)
          GROUP BY order_id, subtotal HAVING abs(subtotal - ifnull(sum(line_total), 0)) > 0.01
UNION ALL SELECT 'tax', order_id FROM all_orders WHERE abs(round(subtotal * 0.21, 2) - tax_amount) > 0.01
UNION ALL SELECT 'order_total', order_id FROM all_orders
          WHERE abs(subtotal + tax_amount + shipping_fee - total_amount) > 0.01
