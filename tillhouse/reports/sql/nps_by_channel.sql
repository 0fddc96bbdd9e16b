SELECT channel, count(*) AS responses, round(1000 * sum(vote) / count(*)) / 10 AS nps
FROM loaded_answers GROUP BY channel
