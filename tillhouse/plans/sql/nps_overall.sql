SELECT 100 * sum(vote) / nullif(count(*), 0) AS nps, count(*) AS responses FROM loaded_answers
