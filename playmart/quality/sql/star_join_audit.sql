WITH pointers AS (
    SELECT 'songplays' AS table_name, 'users' AS dimension, user_id::VARCHAR AS key_value
    FROM build_songplays
    UNION ALL SELECT 'songplays', 'songs', song_id FROM build_songplays
    UNION ALL SELECT 'songplays', 'artists', artist_id FROM build_songplays
    UNION ALL SELECT 'songplays', 'time', start_time::VARCHAR FROM build_songplays
    UNION ALL SELECT 'songs', 'artists', artist_id FROM build_songs
), matched AS (
    SELECT *, (SELECT count(*) FROM offered_keys AS target
               WHERE target.table_name = dimension AND target.key_value = pointers.key_value)
                   AS matches
    FROM pointers
)
SELECT table_name, dimension, count(matches) AS row_count,
       count(matches) - count(key_value) AS null_keys,
       count(key_value) FILTER (matches = 0) AS orphans,
       count(*) FILTER (matches > 1) AS multiplied,
       coalesce(sum(matches), 0)::BIGINT AS joined_rows
FROM (VALUES
    ('songplays', 'users'), ('songplays', 'songs'), ('songplays', 'artists'), ('songplays', 'time'),
    ('songs', 'artists')
) AS links (table_name, dimension)
LEFT JOIN matched USING (table_name, dimension)
GROUP BY table_name, dimension
