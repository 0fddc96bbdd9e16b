WITH spans(period, first, after) AS (
    SELECT month, min(date), max(date) + 1 FROM days GROUP BY month
    UNION ALL SELECT 'YTD', DATE '2025-01-01', DATE '2025-10-01'
),
compared AS (
    SELECT choice.channel, period,
           ifnull(sum(total_amount) FILTER (date >= first AND date < after), 0)::DECIMAL(22, 2) AS revenue,
           if(year(first) > 2024, ifnull(sum(total_amount) FILTER (
               date >= first - INTERVAL 1 YEAR
               AND date < after - INTERVAL 1 YEAR), 0)::DECIMAL(22, 2), NULL) AS prior_year_revenue,
           sum(total_amount) FILTER (period != 'YTD' AND date >= first - INTERVAL 1 MONTH AND date < first) AS before
    FROM spans JOIN channel_choices AS choice ON true LEFT JOIN sales ON choice.channel IN (sales.channel, 'All')
    GROUP BY choice.channel, period, first
)
SELECT channel, period, revenue, prior_year_revenue,
       100 * (revenue - prior_year_revenue) / nullif(prior_year_revenue, 0) AS yoy_pct,
       100 * (revenue - before) / nullif(before, 0) AS mom_pct
FROM compared
