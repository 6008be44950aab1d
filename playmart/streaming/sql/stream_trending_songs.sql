SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, artist, song)::INT
           AS position,
       song, artist, count(*) AS plays
FROM (
    SELECT song, artist,
           time_bucket(INTERVAL 6 HOUR, moment) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM dated_plays
    WHERE song IS NOT NULL AND artist IS NOT NULL
)
GROUP BY window_start, song, artist
QUALIFY position <= 5
