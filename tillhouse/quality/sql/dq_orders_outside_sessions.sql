SELECT 'order_within_session' AS rule, order_id AS offender, customer_id, order_date
FROM all_orders AS o
WHERE channel = 'ONLINE' AND NOT EXISTS (
    FROM web_session AS s
    WHERE s.customer_id = o.customer_id AND order_date BETWEEN started_at AND ifnull(ended_at, 'infinity')
)
