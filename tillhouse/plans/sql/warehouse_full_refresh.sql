WITH dimensions(table_name, row_count) AS (
    SELECT 'dim_customer', count(*) + 1 FROM accounts
    UNION ALL SELECT 'dim_store', count(*) + 1 FROM store
    UNION ALL SELECT 'dim_product', count(*) FROM product
    UNION ALL SELECT 'dim_date', count(*) FROM days
    UNION ALL SELECT 'dim_traffic', count(*) FROM traffic
    UNION ALL SELECT 'dim_channel', count(*) FROM channels
    UNION ALL SELECT 'dim_province', count(*) FROM province
    UNION ALL SELECT 'dim_payment_method', count(*) FROM methods
    UNION ALL SELECT 'dim_order_status', count(*) FROM statuses
),
facts(table_name, row_count, source_rows) AS (
    SELECT 'fact_sales_order', count(*), (SELECT count(*) FROM all_orders) FROM loaded_orders
    UNION ALL SELECT 'fact_sales_item', count(*), (SELECT count(*) FROM all_items) FROM loaded_items
    UNION ALL SELECT 'fact_payment', count(*), (SELECT count(*) FROM all_payments) FROM loaded_payments
    UNION ALL SELECT 'fact_shipment', count(*), (SELECT count(*) FROM all_shipments) FROM loaded_shipments
    UNION ALL SELECT 'fact_web_session', count(*), (SELECT count(*) FROM all_sessions) FROM loaded_sessions
    UNION ALL SELECT 'fact_nps', count(*), (SELECT count(*) FROM all_answers) FROM loaded_answers
),
marts(table_name, row_count) AS (
    SELECT 'sales_cube', count(*) FROM sales_cells
    UNION ALL SELECT 'nps_cube', count(*) FROM nps_cells
    UNION ALL SELECT 'active_users_cube', count(*) FROM user_cells
    UNION ALL SELECT 'product_rank_cube', count(*) FROM product_cells
    UNION ALL SELECT 'sales_daily', count(DISTINCT (date, channel, province)) FROM sales
    UNION ALL SELECT 'ticket_monthly', count(DISTINCT (month, channel, province)) FROM sales
    UNION ALL SELECT 'sales_by_province', count(DISTINCT (month, channel, province, province_code)) FROM sales
    UNION ALL SELECT 'product_ranking', count(DISTINCT (month, channel, province, product, category)) FROM sold_items
    UNION ALL SELECT 'active_users_daily', count(DISTINCT (date, source_name)) + count(DISTINCT date)
              FROM loaded_sessions
    UNION ALL SELECT 'active_users_monthly', count(*) FROM user_cells WHERE month != 'All'
    UNION ALL SELECT 'nps_daily', count(DISTINCT (date, channel)) + count(DISTINCT date) FROM loaded_answers
    UNION ALL SELECT 'nps_monthly', count(*) FROM nps_cells WHERE month != 'All'
    UNION ALL SELECT 'filter_months', count(*) FROM month_choices
    UNION ALL SELECT 'filter_channels', count(*) FROM channel_choices
    UNION ALL SELECT 'filter_provinces', count(*) + 1 FROM province
)
SELECT table_name, 'fact' AS layer, row_count, source_rows - row_count AS rejected_rows FROM facts
UNION ALL SELECT table_name, 'dimension', row_count, 0 FROM dimensions
UNION ALL SELECT table_name, 'mart', row_count, 0 FROM marts
