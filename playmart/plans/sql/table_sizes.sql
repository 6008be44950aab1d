-- The seven tables in the order in which one run fills them, with the rows that it leaves in each.
SELECT step_no::INT AS step_no, table_name,
       CASE table_name
           WHEN 'staging_events' THEN (SELECT count(*) FROM staging_events)
           WHEN 'staging_songs' THEN (SELECT count(*) FROM staging_songs)
           ELSE count(key_value)
       END AS row_count,
       count(DISTINCT key_value) AS distinct_keys,
       count(offered_keys.table_name) - count(key_value) AS refused_rows
FROM (VALUES
    (1, 'staging_events'), (2, 'staging_songs'), (3, 'songplays'), (4, 'users'), (5, 'songs'),
    (6, 'artists'), (7, 'time')
) AS steps (step_no, table_name)
LEFT JOIN offered_keys USING (table_name)
GROUP BY step_no, table_name
