SELECT nps_id, strftime(date, '%Y%m%d')::INT AS date_key, customer_key, channel_key, score,
       ['DETRACTOR', 'PASSIVE', 'PROMOTER'][vote + 2] AS nps_category, comment, responded_at
FROM loaded_answers
