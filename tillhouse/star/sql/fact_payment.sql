SELECT payment_id, order_id, date_key, strftime(paid_at, '%Y%m%d')::INT AS paid_date_key, channel_key,
       payment_method_key, payment_status AS status, amount, paid_at, transaction_ref
FROM loaded_payments
