-- Load 0 is what was staged before. The catalog files come between loads 1 and 2.
WITH arrivals AS (
    SELECT *, 0 AS arrival FROM staging_events
    UNION ALL
    SELECT * EXCLUDE (file_path, line_no, landed_at),
           CASE WHEN landed_at < '2025-03-20' THEN 1 WHEN landed_at < '2025-03-25' THEN 2 ELSE 3 END
    FROM delivered_events
), first_plays AS (
    SELECT * EXCLUDE (arrival), min(arrival) AS load_no
    FROM arrivals WHERE page = 'NextSong' GROUP BY ALL
), listed AS (
    SELECT title, artist_name, 0 AS since FROM staging_songs
    UNION ALL
    SELECT title, artist_name, 2 FROM delivered_songs
), gained AS (
    SELECT load_no, unnest(
        CASE WHEN ts BETWEEN -9223372036854999 AND 9223372036854999 AND sessionid IS NOT NULL
             THEN ['songplays', 'time'] ELSE ['songplays_refused'] END
    ) AS table_name
    FROM first_plays LEFT JOIN listed ON song = title AND artist = artist_name AND since <= load_no
    UNION ALL
    SELECT min(load_no), 'users' FROM first_plays WHERE userid IS NOT NULL
    GROUP BY userid, firstname, lastname, gender, level
)
SELECT load_no, table_name, count(*) AS rows_added FROM gained WHERE load_no > 0 GROUP BY ALL
