WITH loaded AS (
    SELECT *, file_path IN (SELECT file_path FROM load_rejects WHERE feed = 'log') AS is_removed
    FROM delivered_events
), stored AS (
    SELECT 'staging_events' AS table_name, is_removed FROM loaded
    UNION ALL
    SELECT unnest(['songplays', 'time']), is_removed
    FROM loaded LEFT JOIN staging_songs ON song = title AND artist = artist_name
    WHERE page = 'NextSong' AND abs(ts) <= 9223372036854999 AND sessionid IS NOT NULL
    UNION ALL
    SELECT 'users', bool_and(is_removed) FROM loaded
    WHERE page = 'NextSong' AND userid IS NOT NULL
    GROUP BY userid, firstname, lastname, gender, level
    UNION ALL SELECT 'staging_songs', false FROM staging_songs
    UNION ALL SELECT 'songs', false FROM build_songs
    UNION ALL SELECT 'artists', false FROM build_artists
)
SELECT table_name, count(is_removed) AS rows_before, count(*) FILTER (is_removed) AS rows_removed,
       count(*) FILTER (NOT is_removed) AS rows_after
FROM (SELECT unnest(['staging_events', 'staging_songs', 'songplays', 'users', 'songs', 'artists',
                     'time']) AS table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name
