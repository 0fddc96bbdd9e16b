SELECT 'dim_province' AS dimension, province_key AS member_key, province_id, code, name, NULL::BOOLEAN AS is_sale
FROM province JOIN province_keys USING (province_id)
UNION ALL SELECT 'dim_channel', channel_key, NULL, channel, channel, NULL FROM channels
UNION ALL SELECT 'dim_payment_method', payment_method_key, NULL, method, method_name, NULL FROM methods
UNION ALL SELECT 'dim_order_status', status_key, NULL, status, description, status_key IN (2, 3) FROM statuses
