SELECT order_item_id, order_id, date_key, customer_key, channel_key, store_key, province_key, product_key,
       status_key, is_sale, quantity, unit_price, discount_amount, line_total
FROM loaded_items
