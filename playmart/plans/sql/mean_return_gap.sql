-- Rounded half up in whole hundredths of a day, of which each has 864 seconds.
SELECT ((2 * sum(gap) + 864 * count(gap)) // nullif(2 * 864 * count(gap), 0)) / 100 AS gap_in_days
FROM (
    SELECT min(second) - lag(min(second)) OVER (PARTITION BY userid ORDER BY min(second)) AS gap
    FROM all_plays
    GROUP BY userid, sessionid
)
