SELECT if(length(period) = 7, 'month', 'day') AS grain, period, shown AS channel, count(*) AS responses,
       count(*) FILTER (vote = 1) AS promoters, count(*) FILTER (vote = 0) AS passives,
       count(*) FILTER (vote = -1) AS detractors, 100 * sum(vote) / count(*) AS nps
FROM loaded_answers, unnest([date::VARCHAR, month]) AS p(period), unnest([channel, 'All']) AS c(shown)
GROUP BY period, shown
