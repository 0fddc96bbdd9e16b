WITH figures(measure, value) AS (
    SELECT 'orders', nullif(count(*), 0)::DOUBLE FROM sales
    UNION ALL SELECT 'revenue', sum(total_amount)::DOUBLE FROM sales
    UNION ALL SELECT 'avg_ticket', round(100 * sum(total_amount) / count(*)) / 100 FROM sales
    UNION ALL SELECT 'net_revenue', sum(subtotal)::DOUBLE FROM sales
    UNION ALL SELECT 'tax', sum(tax_amount)::DOUBLE FROM sales
    UNION ALL SELECT 'shipping', sum(shipping_fee)::DOUBLE FROM sales
    UNION ALL SELECT 'responses', nullif(count(*), 0) FROM loaded_answers
    UNION ALL SELECT 'nps', round(1000 * sum(vote) / count(*)) / 10 FROM loaded_answers
    UNION ALL SELECT 'sessions', nullif(count(*), 0) FROM loaded_sessions
    UNION ALL SELECT 'active_users', nullif(count(DISTINCT active_user_key), 0) FROM loaded_sessions
    UNION ALL SELECT 'units', sum(quantity)::DOUBLE FROM sold_items
    UNION ALL SELECT 'item_revenue', sum(line_total)::DOUBLE FROM sold_items
    UNION ALL SELECT 'unmatched_rows', 0
)
SELECT measure, value AS cube_value,
       if(measure IN ('net_revenue', 'tax', 'shipping', 'active_users'), NULL, value) AS detail_value
FROM figures
