WITH runs AS (
    SELECT userid, count(*)::INT AS days, min(day) AS first_day, max(day) AS last_day
    FROM (
        SELECT userid, day,
               day - dense_rank() OVER (PARTITION BY userid ORDER BY day)::INT AS streak
        FROM dated_listener_plays
        GROUP BY userid, day
    )
    GROUP BY userid, streak
)
SELECT userid AS user_id, count(*) AS streaks, max(days) AS longest_days,
       first(first_day ORDER BY days DESC, first_day) AS longest_start,
       first(last_day ORDER BY days DESC, first_day) AS longest_end,
       coalesce(max(days) FILTER (last_day = (SELECT max(last_day) FROM runs)), 0) AS current_days
FROM runs
GROUP BY userid
