WITH asked AS (
    SELECT DISTINCT userid FROM erasure_requests WHERE userid IS NOT NULL
), all_events AS (
    SELECT *, coalesce(userid IN (SELECT userid FROM asked), false) AS is_erased
    FROM (SELECT * FROM staging_events
          UNION ALL SELECT * EXCLUDE (file_path, line_no, landed_at) FROM delivered_events)
), stored AS (
    SELECT 'staging_events' AS table_name, is_erased FROM all_events
    UNION ALL
    SELECT unnest(CASE WHEN abs(ts) <= 9223372036854999 AND sessionid IS NOT NULL
                       THEN ['songplays', 'time']
                       ELSE ['refused_plays'] END), is_erased
    FROM all_events LEFT JOIN staging_songs ON song = title AND artist = artist_name
    WHERE page = 'NextSong'
    UNION ALL
    SELECT 'users', is_erased
    FROM (SELECT DISTINCT userid, firstname, lastname, gender, level, is_erased FROM all_events
          WHERE page = 'NextSong' AND userid IS NOT NULL)
    UNION ALL SELECT 'staging_songs', false FROM staging_songs
    UNION ALL SELECT 'songs', false FROM build_songs
    UNION ALL SELECT 'artists', false FROM build_artists
    UNION ALL
    SELECT 'rejected_lines', EXISTS (
        SELECT 1 FROM asked WHERE regexp_matches(raw, '"userId":[ "]*' || userid || '([^0-9]|$)'))
    FROM load_rejects WHERE feed = 'log'
)
SELECT table_name, count(is_erased) AS rows_before, count(*) FILTER (is_erased) AS rows_erased,
       count(*) FILTER (NOT is_erased) AS rows_after
FROM (SELECT unnest(['staging_events', 'staging_songs', 'songplays', 'users', 'songs', 'artists',
                     'time', 'refused_plays', 'rejected_lines']) AS table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name
