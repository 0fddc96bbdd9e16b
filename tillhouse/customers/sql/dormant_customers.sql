SELECT customer_id, accounts.status, max(order_date) AS last_order_at,
       if(last_order_at IS NULL, 'never_ordered', 'lapsed') AS reason
FROM accounts LEFT JOIN sales_order USING (customer_id)
GROUP BY customer_id, accounts.status, created_at
HAVING ifnull(max(order_date) < '2025-06-02 23:59:59', created_at < '2025-04-03 23:59:59')
