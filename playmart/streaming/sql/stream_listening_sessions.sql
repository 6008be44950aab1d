WITH marked AS (
    SELECT *, second - lag(second)
           OVER (PARTITION BY userid ORDER BY second) > 1800 AS follows_silence
    FROM dated_listener_plays
), numbered AS (
    SELECT *, count(*) FILTER (follows_silence)
           OVER (PARTITION BY userid ORDER BY second) AS stretch FROM marked
)
SELECT userid AS user_id, min(start_time) AS first_play, max(start_time) AS last_play,
       count(*) AS plays,
       count(DISTINCT sessionid) AS app_sessions
FROM numbered
GROUP BY userid, stretch
