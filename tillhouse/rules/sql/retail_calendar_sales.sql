WITH occasions AS (
    SELECT date - if(month(date) = 8, 7, 10) AS first, date AS last FROM days
    WHERE month(date) IN (6, 8, 10) AND dayname(date) = 'Sunday' AND day(date) BETWEEN 15 AND 21
)
SELECT date, discount_pct > 0 AS campaign, discount_pct, free_shipping,
       dayname(date) = 'Tuesday' AND (day(date) BETWEEN 8 AND 14 OR day(date) BETWEEN 22 AND 28) AS newsletter,
       dayname(date) != 'Sunday' AND NOT is_holiday AS stores_open,
       EXISTS (FROM occasions WHERE date BETWEEN first AND last) AS gift_season,
       delay[1] AS extra_min, delay[2] AS extra_max, ifnull(orders, 0) AS orders,
       ifnull(revenue, 0)::DECIMAL(22, 2) AS revenue
FROM days JOIN calendar USING (date)
LEFT JOIN (SELECT date, count(*) AS orders, sum(total_amount) AS revenue FROM sales GROUP BY date) USING (date)
