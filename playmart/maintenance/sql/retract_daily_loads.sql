-- A new request goes only if no file without a bad record delivered it as well.
WITH staying AS (
    SELECT * EXCLUDE (file_path, line_no, landed_at) FROM delivered_events
    WHERE file_path NOT IN (SELECT file_path FROM load_rejects WHERE feed = 'log')
), loaded AS (
    SELECT *, false AS is_removed FROM staging_events
    UNION ALL SELECT *, false FROM (FROM new_requests INTERSECT FROM staying)
    UNION ALL SELECT *, true FROM (FROM new_requests EXCEPT FROM staying)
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
)
SELECT table_name, count(is_removed) AS rows_before, count(*) FILTER (is_removed) AS rows_removed,
       count(*) FILTER (NOT is_removed) AS rows_after, count(is_removed) AS rows_reloaded
FROM (SELECT unnest(['staging_events', 'songplays', 'users', 'time']) AS table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name
