WITH buyers AS (SELECT count(*) AS purchases FROM sales SEMI JOIN accounts USING (customer_id) GROUP BY customer_id)
SELECT purchases, count(*) AS buyers, 100 * count(*) / (SELECT count(*) FROM buyers) AS share_pct,
       (SELECT 100 * avg((purchases > 1)::INT) FROM buyers) AS repeat_rate_pct
FROM buyers GROUP BY purchases
