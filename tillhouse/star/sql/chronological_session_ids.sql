SELECT session_id, started_at, 10999999999 + row_number() OVER (ORDER BY started_at, session_id) AS chronological_id
FROM all_sessions
