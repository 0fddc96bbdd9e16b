WITH sold AS (
    SELECT *, strftime(order_date, '%Y-%m') AS month FROM all_orders WHERE status IN ('PAID', 'FULFILLED')
),
takings AS (SELECT month, count(*) AS orders, sum(total_amount)::DOUBLE AS revenue FROM sold GROUP BY month),
votes AS (
    SELECT strftime(responded_at, '%Y-%m') AS month, 100 * avg((score >= 9)::INT - (score <= 6)::INT) AS nps
    FROM all_answers GROUP BY ALL
),
visits AS (
    SELECT strftime(started_at, '%Y-%m') AS month, count(DISTINCT customer_id) AS customers,
           count(*) - count(customer_id) AS anonymous_sessions
    FROM all_sessions GROUP BY ALL
),
leaders AS (
    SELECT month, name FROM sold JOIN all_items USING (order_id) JOIN product USING (product_id) GROUP BY month, name
    QUALIFY row_number() OVER (PARTITION BY month ORDER BY sum(line_total) DESC, name) = 1
)
SELECT month, ifnull(orders, 0) AS orders, ifnull(revenue, 0) AS revenue, ifnull(revenue / orders, 0) AS avg_ticket,
       ifnull(customers, 0) AS customers, ifnull(anonymous_sessions, 0) AS anonymous_sessions, ifnull(nps, 0) AS nps,
       ifnull(name, '-') AS top_product
FROM takings FULL JOIN votes USING (month) LEFT JOIN visits USING (month) LEFT JOIN leaders USING (month)
