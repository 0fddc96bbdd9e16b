SELECT status, is_sale, count(*) AS orders, sum(total_amount)::DECIMAL(22, 2) AS amount FROM loaded_orders GROUP BY ALL
