SELECT month, count(DISTINCT active_user_key) AS active_users,
       count(DISTINCT if(customer_id IS NULL, NULL, customer_key)) AS logged_in_customers, count(*) AS sessions
FROM loaded_sessions GROUP BY month
