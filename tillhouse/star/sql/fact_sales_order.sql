SELECT order_id, date_key, customer_key, channel_key, store_key, province_key, payment_method_key, status_key,
       order_date AS order_timestamp, is_sale, subtotal, tax_amount, shipping_fee, total_amount
FROM loaded_orders
