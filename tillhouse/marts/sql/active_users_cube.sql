SELECT month, source, active_users, sessions FROM user_cells
