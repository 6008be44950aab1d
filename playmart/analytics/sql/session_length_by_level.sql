SELECT level, count(*) AS sessions, avg(span) AS mean_seconds,
       quantile_cont(size, 0.5) AS median_plays, quantile_cont(size, 0.9) AS p90_plays,
       quantile_cont(span, 0.5) AS median_seconds, quantile_cont(span, 0.9) AS p90_seconds
FROM (
    SELECT level, count(*) AS size, max(second) - min(second) AS span
    FROM listener_plays
    GROUP BY userid, sessionid, level
)
GROUP BY level
