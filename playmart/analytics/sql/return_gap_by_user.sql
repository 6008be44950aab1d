WITH differences AS (
    SELECT userid, min(second) - max(max(second + greatest(coalesce(length, 0), 0)::BIGINT)) OVER (
        PARTITION BY userid ORDER BY min(second), sessionid
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS difference
    FROM listener_plays
    GROUP BY userid, sessionid
)
SELECT userid AS user_id, count(*) AS sessions, count(*) FILTER (difference < 0) AS "overlaps",
       avg(greatest(difference, 0)) FILTER (difference IS NOT NULL) / 86400 AS mean_gap_days,
       max(greatest(difference, 0)) FILTER (difference IS NOT NULL) / 86400 AS max_gap_days
FROM differences
GROUP BY userid
