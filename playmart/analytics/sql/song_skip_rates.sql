SELECT song, artist, count(*) AS judged, count(*) FILTER (next_ts - ts < length * 500) AS skipped,
       skipped / judged AS skip_rate
FROM (
    SELECT *, min(ts) OVER (
        PARTITION BY userid, sessionid ORDER BY ts RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ) AS next_ts
    FROM listener_plays
)
WHERE next_ts IS NOT NULL AND length > 0 AND song IS NOT NULL AND artist IS NOT NULL
GROUP BY song, artist
