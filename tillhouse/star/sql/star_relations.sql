-- The relations that every definition may use: the extracts without copies, the star and the marts.
WITH
accounts AS (SELECT DISTINCT * FROM customer_account),
addresses AS (SELECT DISTINCT * FROM address),
all_orders AS (SELECT DISTINCT * FROM sales_order),
all_items AS (SELECT DISTINCT * FROM sales_order_item),
all_payments AS (SELECT DISTINCT * FROM payment),
all_shipments AS (SELECT DISTINCT * FROM shipment),
all_sessions AS (SELECT DISTINCT * FROM web_session),
all_answers AS (SELECT DISTINCT * FROM nps_response),
first_payments AS (FROM all_payments QUALIFY payment_id = min(payment_id) OVER (PARTITION BY order_id)),
first_shipments AS (FROM all_shipments QUALIFY shipment_id = min(shipment_id) OVER (PARTITION BY order_id)),
days AS (
    SELECT moment::DATE AS date, strftime(moment, '%Y-%m') AS month
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-10-01', INTERVAL 1 DAY) AS r(moment)
),
months AS (SELECT DISTINCT month FROM days),
calendar AS (
    SELECT moment::DATE AS date, strftime(moment, '%m-%d') IN ('01-01', '05-01', '12-25') AS is_holiday,
           isodow(moment) < 6 AND NOT is_holiday AS is_business_day,
           sum(is_business_day::INT) OVER (ORDER BY moment) AS business_days_so_far,
           CASE WHEN date BETWEEN '2024-05-13' AND '2024-05-15' OR date BETWEEN '2025-05-12' AND '2025-05-14' THEN 20
                WHEN date BETWEEN '2024-11-04' AND '2024-11-06' OR date BETWEEN '2024-11-29' AND '2024-12-01' THEN 15
                ELSE 0 END AS discount_pct,
           discount_pct = 20 OR date BETWEEN '2024-11-04' AND '2024-11-06' AS free_shipping,
           CASE WHEN date BETWEEN '2024-07-01' AND '2024-08-31' THEN [2, 5]
                WHEN free_shipping OR date BETWEEN '2024-12-10' AND '2024-12-24' THEN [1, 2]
                ELSE [0, 0] END AS delay
    FROM range(TIMESTAMP '1900-01-01', TIMESTAMP '2200-01-01', INTERVAL 1 DAY) AS r(moment)
),
business_days AS (SELECT date, business_days_so_far AS number FROM calendar WHERE is_business_day),
channels(channel_key, channel) AS (VALUES (1, 'ONLINE'), (2, 'OFFLINE')),
statuses(status_key, status, description) AS (
    VALUES (1, 'CREATED', 'Not yet paid'), (2, 'PAID', 'Paid, not yet delivered'),
           (3, 'FULFILLED', 'Delivered or carried out'), (4, 'CANCELLED', 'Cancelled'),
           (5, 'REFUNDED', 'Delivered, then refunded')
),
customer_keys AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_key FROM accounts),
store_keys AS (SELECT store_id, (row_number() OVER (ORDER BY store_id))::INT AS store_key FROM store),
province_keys AS (SELECT province_id, (row_number() OVER (ORDER BY province_id))::INT AS province_key FROM province),
methods AS (
    SELECT method, (row_number() OVER (ORDER BY method))::INT AS payment_method_key,
           CASE WHEN method IN ('CARD', 'CASH', 'GATEWAY', 'TRANSFER') THEN method[1] || lower(method[2:])
                ELSE method END AS method_name
    FROM payment GROUP BY method
),
source_names(source, source_name) AS (
    VALUES ('ads', 'Social ads'), ('direct', 'Direct / newsletter'), ('organic', 'Organic search'),
           ('referral', 'Referral')
),
traffic AS (
    SELECT (row_number() OVER (ORDER BY source, device))::INT AS traffic_key, source,
           coalesce(source_name, source) AS source_name, device
    FROM (SELECT DISTINCT ifnull(source, 'unknown') AS source, ifnull(device, 'unknown') AS device FROM web_session)
    LEFT JOIN source_names USING (source)
),
products AS (
    SELECT row_number() OVER (ORDER BY product_id) AS product_key, product.*,
           own.name AS category, above.name AS family
    FROM product
    LEFT JOIN product_category AS own ON own.category_id = product.category_id
    LEFT JOIN product_category AS above ON above.category_id = own.parent_id
),
destinations AS (
    SELECT address_id AS shipping_address_id, city, province.* RENAME (name AS province, code AS province_code)
    FROM addresses JOIN province USING (province_id)
),
judged_orders AS (
    SELECT *, CASE
        WHEN payments IS NULL THEN 'no_payment'
        WHEN province IS NULL THEN 'no_province'
        WHEN channel_key IS NULL THEN 'bad_channel'
        WHEN status_key IS NULL THEN 'bad_status'
        WHEN payments > 1 THEN 'several_payments'
        WHEN order_date::DATE NOT BETWEEN '2024-01-01' AND '2025-09-30' THEN 'outside_calendar'
    END AS reason
    FROM all_orders
    LEFT JOIN (SELECT order_id, count(*) AS payments FROM all_payments GROUP BY order_id) USING (order_id)
    LEFT JOIN destinations USING (shipping_address_id)
    LEFT JOIN channels USING (channel)
    LEFT JOIN statuses USING (status)
),
loaded_orders AS (
    SELECT o.*, p.* EXCLUDE (order_id) RENAME (status AS payment_status),
           order_date::DATE AS date, strftime(order_date, '%Y-%m') AS month,
           strftime(order_date, '%Y%m%d')::INT AS date_key, o.status IN ('PAID', 'FULFILLED') AS is_sale,
           ifnull(customer_key, -1) AS customer_key, ifnull(store_key, -1) AS store_key,
           province_key, payment_method_key, method_name
    FROM judged_orders AS o
    JOIN all_payments AS p USING (order_id)
    JOIN methods USING (method)
    JOIN province_keys USING (province_id)
    LEFT JOIN customer_keys USING (customer_id)
    LEFT JOIN store_keys USING (store_id)
    WHERE reason IS NULL
),
sales AS (FROM loaded_orders WHERE is_sale),
loaded_items AS (
    FROM all_items
    JOIN loaded_orders USING (order_id)
    JOIN (SELECT product_id, product_key, name AS product, category_id, category FROM products) USING (product_id)
    WHERE quantity > 0
),
sold_items AS (FROM loaded_items WHERE is_sale),
loaded_payments AS (
    FROM loaded_orders WHERE ifnull(paid_at::DATE BETWEEN '2024-01-01' AND '2025-09-30', true)
),
loaded_shipments AS (
    SELECT s.*, o.* EXCLUDE (order_id, status), date_diff('second', shipped_at, delivered_at) AS transit_seconds
    FROM all_shipments AS s JOIN loaded_orders AS o USING (order_id)
    WHERE ifnull(shipped_at::DATE BETWEEN '2024-01-01' AND '2025-09-30', true)
      AND ifnull(delivered_at::DATE BETWEEN '2024-01-01' AND '2025-09-30', true)
),
loaded_sessions AS (
    SELECT s.* EXCLUDE (source, device), traffic.*, days.*, ifnull(customer_key, -1) AS customer_key,
           ifnull('C' || s.customer_id, 'S' || session_id) AS active_user_key
    FROM all_sessions AS s
    JOIN days ON days.date = started_at::DATE
    JOIN traffic ON traffic.source = ifnull(s.source, 'unknown') AND traffic.device = ifnull(s.device, 'unknown')
    LEFT JOIN customer_keys USING (customer_id)
),
loaded_answers AS (
    SELECT a.*, days.*, channel_key, ifnull(customer_key, -1) AS customer_key,
           (score >= 9)::INT - (score <= 6)::INT AS vote
    FROM all_answers AS a
    JOIN days ON days.date = responded_at::DATE
    JOIN channels USING (channel)
    LEFT JOIN customer_keys USING (customer_id)
    WHERE score BETWEEN 0 AND 10
),
sales_cells AS (
    SELECT ifnull(month, 'All') AS month, ifnull(channel, 'All') AS channel, ifnull(province, 'All') AS province,
           count(*) AS orders, sum(total_amount)::DOUBLE AS revenue, sum(subtotal)::DOUBLE AS net_revenue,
           sum(tax_amount)::DOUBLE AS tax, sum(shipping_fee)::DOUBLE AS shipping, revenue / orders AS avg_ticket
    FROM sales GROUP BY CUBE (sales.month, sales.channel, sales.province) HAVING count(*) > 0
),
nps_cells AS (
    SELECT ifnull(month, 'All') AS month, ifnull(channel, 'All') AS channel, count(*) AS responses,
           count(*) FILTER (vote = 1) AS promoters, count(*) FILTER (vote = 0) AS passives,
           count(*) FILTER (vote = -1) AS detractors, 100 * sum(vote) / count(*) AS nps
    FROM loaded_answers AS a GROUP BY CUBE (a.month, a.channel) HAVING count(*) > 0
),
user_cells AS (
    SELECT ifnull(month, 'All') AS month, ifnull(source_name, 'All') AS source,
           count(DISTINCT active_user_key) AS active_users, count(*) AS sessions
    FROM loaded_sessions AS s GROUP BY CUBE (s.month, s.source_name) HAVING count(*) > 0
),
product_cells AS (
    SELECT ifnull(month, 'All') AS month, ifnull(channel, 'All') AS channel, ifnull(province, 'All') AS province,
           product, category, sum(quantity)::BIGINT AS units, sum(line_total)::DOUBLE AS item_revenue,
           rank() OVER (PARTITION BY i.month, i.channel, i.province ORDER BY sum(line_total) DESC) AS rank
    FROM sold_items AS i GROUP BY product, category, CUBE (i.month, i.channel, i.province)
),
product_months AS (
    SELECT month, product, sum(quantity) AS month_units, sum(line_total) AS month_revenue,
           rank() OVER (PARTITION BY month ORDER BY sum(line_total) DESC) AS month_rank
    FROM sold_items GROUP BY month, product
),
month_choices AS (SELECT month FROM months UNION SELECT 'All'),
channel_choices AS (SELECT channel FROM channels UNION SELECT 'All'),
province_choices AS (SELECT name AS province FROM province UNION SELECT 'All'),
selections AS (FROM month_choices JOIN channel_choices ON true JOIN province_choices ON true)
