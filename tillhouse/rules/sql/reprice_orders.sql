WITH lines AS (
    SELECT order_id, quantity * list_price::DECIMAL(24, 2) AS gross, discount_amount
    FROM all_items JOIN product USING (product_id) WHERE quantity > 0
),
priced AS (
    SELECT order_id, total_amount, shipping_tariff,
           ifnull(store.address_id = shipping_address_id OR free_shipping, false) AS waived,
           ifnull(sum(gross - if(discount_pct > 0, round(gross * discount_pct * 0.01, 2), discount_amount)), 0) AS net
    FROM all_orders JOIN destinations USING (shipping_address_id)
    LEFT JOIN store USING (store_id) LEFT JOIN lines USING (order_id)
    LEFT JOIN calendar ON calendar.date = if(channel = 'ONLINE', order_date::DATE, NULL)
    GROUP BY ALL
)
SELECT order_id, net::DECIMAL(22, 2) AS subtotal, round(subtotal * 0.21, 2)::DECIMAL(22, 2) AS tax,
       if(waived OR net >= 45000, 0, shipping_tariff)::DECIMAL(22, 2) AS shipping,
       (net + tax + shipping)::DECIMAL(22, 2) AS total, (total_amount - total)::DECIMAL(22, 2) AS gap
FROM priced
