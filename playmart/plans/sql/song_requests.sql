-- Every request for a song, with its time to the second and, if the calendar holds it, its day.
SELECT *, ts // 1000 AS second, (ts % 86400000 + 86400000) % 86400000 // 3600000 AS hour_of_day,
       (second % 86400 + 86400) % 86400 // 3600 AS start_hour,
       CASE WHEN abs(second) <= 9223372036854 THEN make_timestamp(second * 1000000) END
           AS start_time,
       CASE WHEN abs(ts) <= 9e15 THEN make_timestamp(ts * 1000) END AS moment, moment::DATE AS day
FROM staging_events
WHERE page = 'NextSong'
