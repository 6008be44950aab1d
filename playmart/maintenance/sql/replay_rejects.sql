-- All tables are built twice, without and with the repaired records, and compared row by row.
WITH events AS (
    SELECT * EXCLUDE (reason, raw, file_path, line_no, landed_at),
           unnest(if(reason IS NULL, [false, true], [true])) AS is_after
    FROM typed_events
), catalog AS (
    SELECT * EXCLUDE (reason, file_path, landed_at),
           unnest(if(reason IS NULL, [false, true], [true])) AS is_after
    FROM typed_songs
), fact AS (
    SELECT events.is_after, ts // 1000 AS second, userid, level, song_id, artist_id, sessionid,
           location, useragent
    FROM events
    LEFT JOIN catalog
        ON song = title AND artist = artist_name AND events.is_after = catalog.is_after
    WHERE page = 'NextSong' AND abs(ts) <= 9223372036854999 AND sessionid IS NOT NULL
), stored (table_name, is_after, content) AS (
    SELECT 'staging_events', is_after, json_array(*COLUMNS(* EXCLUDE is_after)) FROM events
    UNION ALL
    SELECT 'staging_songs', is_after, json_array(*COLUMNS(* EXCLUDE is_after)) FROM catalog
    UNION ALL
    SELECT 'songplays', is_after, json_array(*COLUMNS(* EXCLUDE is_after)) FROM fact
    UNION ALL
    SELECT 'time', is_after, json_array(second) FROM fact
    UNION ALL
    SELECT DISTINCT 'users', is_after, json_array(userid, firstname, lastname, gender, level)
    FROM events WHERE page = 'NextSong' AND userid IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'songs', is_after, json_array(song_id, title, artist_id, year, duration)
    FROM catalog WHERE song_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'artists', is_after,
           json_array(artist_id, artist_name, artist_location, artist_latitude, artist_longitude)
    FROM catalog WHERE artist_id IS NOT NULL
    UNION ALL
    SELECT 'rejects', unnest(if(reason = 'not_one_object', [false, true], [false])),
           json_array(feed, file_path, line_no, raw)
    FROM load_rejects
), copies AS (
    SELECT table_name, count(*) FILTER (NOT is_after) AS before, count(*) FILTER (is_after) AS after
    FROM stored GROUP BY table_name, content
    UNION ALL
    SELECT unnest(['staging_events', 'staging_songs', 'songplays', 'users', 'songs', 'artists',
                   'time', 'rejects']), 0, 0
)
SELECT table_name, sum(before)::BIGINT AS rows_before,
       sum(greatest(after - before, 0))::BIGINT AS rows_added,
       sum(greatest(before - after, 0))::BIGINT AS rows_removed, sum(after)::BIGINT AS rows_after
FROM copies
GROUP BY table_name
