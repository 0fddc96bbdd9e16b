SELECT session_id, strftime(date, '%Y%m%d')::INT AS date_key, customer_key, traffic_key, active_user_key,
       customer_id IS NOT NULL AS is_logged_in, started_at, ended_at,
       date_diff('second', started_at, ended_at) AS duration_seconds
FROM loaded_sessions
