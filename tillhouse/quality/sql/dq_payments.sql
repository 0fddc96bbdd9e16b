WITH matched AS (SELECT p.*, channel, order_date, total_amount FROM all_payments AS p JOIN all_orders USING (order_id))
SELECT 'one_payment' AS rule, order_id AS offender FROM all_orders LEFT JOIN all_payments USING (order_id)
GROUP BY order_id HAVING count(payment_id) != 1
UNION ALL SELECT 'payment_fields', payment_id FROM all_payments
          WHERE if(paid_at IS NULL, status IN ('PAID', 'REFUNDED') OR transaction_ref != '',
                   status NOT IN ('PAID', 'REFUNDED') OR (ifnull(transaction_ref, '') = '' AND method != 'CASH'))
UNION ALL SELECT 'payment_amount', payment_id FROM matched WHERE amount != total_amount
UNION ALL SELECT 'method_for_channel', payment_id FROM matched
          WHERE (channel = 'ONLINE' AND method NOT IN ('CARD', 'GATEWAY'))
             OR (channel = 'OFFLINE' AND method NOT IN ('CASH', 'CARD', 'TRANSFER'))
UNION ALL SELECT 'paid_after_order', payment_id FROM matched WHERE paid_at < order_date
UNION ALL SELECT 'store_payment_delay', payment_id FROM matched
          WHERE channel = 'OFFLINE' AND paid_at > order_date + INTERVAL 5 MINUTE
