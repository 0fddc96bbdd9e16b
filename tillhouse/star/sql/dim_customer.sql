SELECT customer_key, customer_id, email, first_name, last_name, concat_ws(' ', first_name, last_name) AS full_name,
       phone, status, ifnull(MAP {'A': 'Active', 'I': 'Deregistered'}[status], 'Unknown') AS status_name, created_at
FROM accounts JOIN customer_keys USING (customer_id)
UNION ALL BY NAME
SELECT -1 AS customer_key, 'Unknown' AS full_name, 'N/A' AS status, 'Unknown / anonymous' AS status_name
