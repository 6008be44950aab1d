SELECT *, plays * (catalog_rows - 1) AS extra_fact_rows
FROM (
    SELECT title, artist_name, count(*) AS catalog_rows, count(DISTINCT song_id) AS song_ids,
           (SELECT count(*) FROM all_plays WHERE song = title AND artist = artist_name) AS plays
    FROM staging_songs
    WHERE title IS NOT NULL AND artist_name IS NOT NULL
    GROUP BY title, artist_name
    HAVING count(*) > 1
)
