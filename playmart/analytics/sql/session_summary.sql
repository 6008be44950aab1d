SELECT userid AS user_id, sessionid AS session_id, min(start_time) AS session_start,
       max(start_time) AS last_play, count(*) AS plays,
       count(DISTINCT (song, artist)) FILTER (song IS NOT NULL AND artist IS NOT NULL) AS songs,
       sum(coalesce(length, 0))::BIGINT AS song_seconds,
       first(level ORDER BY ts, level) FILTER (level IS NOT NULL) AS first_level,
       last(level ORDER BY ts, level) FILTER (level IS NOT NULL) AS last_level
FROM dated_listener_plays
GROUP BY userid, sessionid
