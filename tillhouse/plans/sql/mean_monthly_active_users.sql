SELECT avg(active_users) AS mean_monthly_users FROM user_cells WHERE month != 'All' AND source = 'All'
