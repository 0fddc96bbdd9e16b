SELECT 'address_single_owner' AS rule, offender, count(DISTINCT [customer_id]) AS customers,
       count(DISTINCT order_id) AS orders
FROM all_orders, unnest([billing_address_id, shipping_address_id]) AS used(offender)
WHERE offender IS NOT NULL AND NOT EXISTS (FROM store WHERE address_id = offender)
GROUP BY offender HAVING customers > 1
