WITH distinct_plays AS (
    SELECT *, make_timestamp(ts * 1000)::DATE AS day
    FROM (SELECT DISTINCT *, false AS is_new FROM staging_events UNION ALL SELECT *, true
        FROM new_requests)
    WHERE page = 'NextSong' AND abs(ts) <= 9e15 AND sessionid IS NOT NULL
)
SELECT day, level, count(*) AS plays, count(DISTINCT userid) AS listeners,
       count(DISTINCT sessionid) AS sessions,
       bool_or(bool_or(is_new)) OVER (PARTITION BY day) AS refreshed
FROM distinct_plays
GROUP BY day, level
