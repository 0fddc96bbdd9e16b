SELECT ifnull(s.source, 'All') AS source, ifnull(s.device, 'All') AS device, count(*) AS sessions,
       100 * count(*) / (SELECT count(*) FROM loaded_sessions) AS share_pct,
       100 * count(*) FILTER (customer_id IS NULL) / count(*) AS anonymous_pct,
       if(s.source IS NULL AND s.device IS NULL,
          100 * (SELECT count(*) FROM sales WHERE channel = 'ONLINE') / count(*), NULL) AS conversion_pct
FROM loaded_sessions AS s GROUP BY CUBE (s.source, s.device) HAVING count(*) > 0
