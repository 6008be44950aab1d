WITH spelt AS (
    SELECT *, landed_at >= TIMESTAMP '2025-03-27' AS is_new,
           if(is_new, nullif(trim(raw ->> '$.bitRate', ' '), ''), NULL) AS value,
           try_cast(value AS DECIMAL(38, 10)) AS number, try_cast(number AS INT) AS bitrate
    FROM typed_events WHERE reason IS NULL
), loaded AS (
    SELECT * FROM spelt WHERE value IS NULL OR bitrate = number
), stored AS (
    SELECT 'staging_events' AS table_name, bitrate, is_new FROM loaded
    UNION ALL
    SELECT 'songplays', bitrate, is_new
    FROM loaded LEFT JOIN staging_songs ON song = title AND artist = artist_name
    WHERE page = 'NextSong' AND abs(ts) <= 9223372036854999 AND sessionid IS NOT NULL
)
SELECT table_name, bitrate, count(*) FILTER (NOT is_new) AS old_rows,
       count(*) FILTER (is_new) AS new_rows
FROM stored
GROUP BY ALL
