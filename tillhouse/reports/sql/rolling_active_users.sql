SELECT days.date, count(DISTINCT active_user_key) FILTER (s.date = days.date) AS users_1d,
       count(DISTINCT active_user_key) FILTER (s.date > days.date - 7) AS users_7d,
       count(DISTINCT active_user_key) AS users_28d, users_1d / nullif(users_28d, 0) AS stickiness
FROM days LEFT JOIN loaded_sessions AS s ON s.date BETWEEN days.date - 27 AND days.date
GROUP BY days.date
