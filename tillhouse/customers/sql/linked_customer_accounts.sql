WITH RECURSIVE contacts AS (
    SELECT customer_id, unnest([
        '@' || nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''),
        '#' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')
    ]) AS contact
    FROM accounts
),
spokes AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY contact) AS hub FROM contacts WHERE contact IS NOT NULL
),
links AS (SELECT customer_id AS one, hub AS other FROM spokes UNION SELECT hub, customer_id FROM spokes),
reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM accounts ANTI JOIN (FROM spokes WHERE hub < customer_id) USING (customer_id)
    UNION
    SELECT other, origin FROM reached JOIN links ON one = customer_id
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY customer_id
