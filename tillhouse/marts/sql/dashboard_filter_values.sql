SELECT 'month' AS filter_name, month AS choice FROM month_choices
UNION ALL SELECT 'channel', channel FROM channel_choices
UNION ALL SELECT 'province', name FROM province
UNION ALL SELECT 'province', 'All'
