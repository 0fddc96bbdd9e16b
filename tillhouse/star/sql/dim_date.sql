SELECT strftime(date, '%Y%m%d')::INT AS date_key, date AS full_date, year(date)::SMALLINT AS year,
       quarter(date)::SMALLINT AS quarter, month(date)::SMALLINT AS month, strftime(date, '%B') AS month_name,
       days.month AS year_month, strftime(date, '%V')::SMALLINT AS week_of_year, day(date)::SMALLINT AS day,
       strftime(date, '%u')::SMALLINT AS day_of_week, strftime(date, '%A') AS day_name, day_of_week > 5 AS is_weekend,
       (SELECT count(*) FROM all_orders WHERE order_date::DATE = days.date) AS source_orders
FROM days
