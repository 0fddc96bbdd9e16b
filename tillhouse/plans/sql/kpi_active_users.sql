SELECT if(length(period) = 7, 'month', 'day') AS grain, period, shown AS source,
       count(DISTINCT active_user_key) AS active_users, count(*) AS sessions
FROM loaded_sessions, unnest([date::VARCHAR, month]) AS p(period), unnest([source_name, 'All']) AS s(shown)
GROUP BY period, shown
