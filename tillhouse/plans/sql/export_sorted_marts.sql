WITH records AS (
    SELECT 'sales_cube' AS table_name, month AS period, channel, province, revenue AS value FROM sales_cells
    UNION ALL BY NAME
    SELECT 'sales_daily' AS table_name, date::VARCHAR AS period, channel, province, sum(total_amount)::DOUBLE AS value
    FROM sales GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'ticket_monthly' AS table_name, month AS period, channel, province, sum(total_amount)::DOUBLE AS value
    FROM sales GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'sales_by_province' AS table_name, month AS period, channel, province, province_code,
           sum(total_amount)::DOUBLE AS value
    FROM sales GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'nps_cube' AS table_name, month AS period, channel, nps AS value FROM nps_cells
    UNION ALL BY NAME
    SELECT 'nps_monthly' AS table_name, month AS period, channel, nps AS value FROM nps_cells WHERE month != 'All'
    UNION ALL BY NAME
    SELECT 'nps_daily' AS table_name, date::VARCHAR AS period, ifnull(channel, 'All') AS channel,
           100 * sum(vote) / count(*) AS value
    FROM loaded_answers AS a GROUP BY date, CUBE (a.channel)
    UNION ALL BY NAME
    SELECT 'active_users_cube' AS table_name, month AS period, source, active_users AS value FROM user_cells
    UNION ALL BY NAME
    SELECT 'active_users_monthly' AS table_name, month AS period, source, active_users AS value
    FROM user_cells WHERE month != 'All'
    UNION ALL BY NAME
    SELECT 'active_users_daily' AS table_name, date::VARCHAR AS period, ifnull(source_name, 'All') AS source,
           count(DISTINCT active_user_key) AS value
    FROM loaded_sessions GROUP BY date, CUBE (source_name)
    UNION ALL BY NAME
    SELECT 'product_rank_cube' AS table_name, month AS period, channel, province, product, category, rank,
           item_revenue AS value
    FROM product_cells
    UNION ALL BY NAME
    SELECT 'all_time_ranking' AS table_name, month AS period, channel, province, product, category, rank,
           item_revenue AS value
    FROM product_cells WHERE month = 'All' AND channel = 'All' AND province = 'All'
    UNION ALL BY NAME
    SELECT 'product_ranking' AS table_name, month AS period, channel, province, product, category, month_rank AS rank,
           sum(line_total)::DOUBLE AS value
    FROM sold_items JOIN product_months USING (month, product) GROUP BY ALL
    UNION ALL BY NAME SELECT 'filter_months' AS table_name, month AS period FROM month_choices
    UNION ALL BY NAME SELECT 'filter_channels' AS table_name, channel FROM channel_choices
    UNION ALL BY NAME SELECT 'filter_provinces' AS table_name, name AS province FROM province
    UNION ALL BY NAME SELECT 'filter_provinces' AS table_name, 'All' AS province
)
SELECT table_name,
       row_number() OVER (
           PARTITION BY table_name
           ORDER BY period, IF(table_name = 'product_ranking', rank, 0), channel, r.province, r.source, rank,
                    r.province_code, r.product, r.category
       ) AS position,
       period, channel, nullif(province, '') AS province, nullif(province_code, '') AS province_code,
       nullif(source, '') AS source, nullif(product, '') AS product, nullif(category, '') AS category, rank, value
FROM records AS r
