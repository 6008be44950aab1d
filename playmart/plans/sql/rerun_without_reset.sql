-- The second run joins two copies of the log with two copies of the catalog.
WITH second_fact AS (
    SELECT count(*) AS added
    FROM (SELECT song, artist FROM dated_plays UNION ALL SELECT song, artist FROM dated_plays)
    LEFT JOIN (SELECT * FROM staging_songs UNION ALL SELECT * FROM staging_songs)
        ON song = title AND artist = artist_name
)
SELECT 1 AS run_no, table_name, row_count FROM table_sizes
UNION ALL
SELECT 2, table_name, CASE table_name
    WHEN 'songplays' THEN row_count + (SELECT added FROM second_fact)
    WHEN 'time' THEN 2 * row_count + (SELECT added FROM second_fact)
    ELSE 2 * row_count
END
FROM table_sizes
