-- The catalog files come first, so the new plays are looked up in both old and new songs.
WITH all_songs AS (
    SELECT * FROM staging_songs
    UNION ALL
    SELECT * EXCLUDE (file_path, landed_at) FROM delivered_songs
), new_plays AS (
    SELECT * FROM new_requests WHERE page = 'NextSong'
), added AS (
    SELECT unnest(['songplays', 'time']) AS table_name, count(*) AS rows_added
    FROM new_plays LEFT JOIN all_songs ON song = title AND artist = artist_name
    WHERE abs(ts) <= 9223372036854999 AND sessionid IS NOT NULL
    UNION ALL
    SELECT 'users', count(userid) FROM (
        SELECT userid, firstname, lastname, gender, level FROM new_plays
        EXCEPT SELECT * FROM build_users
    )
    UNION ALL
    SELECT 'songs', count(song_id) FROM (
        SELECT song_id, title, artist_id, year, duration FROM all_songs
        EXCEPT SELECT * FROM build_songs
    )
    UNION ALL
    SELECT 'artists', count(artist_id) FROM (
        SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
        FROM all_songs
        EXCEPT SELECT * FROM build_artists
    )
)
SELECT table_name, row_count AS rows_before, rows_added, row_count + rows_added AS rows_after
FROM table_sizes JOIN added USING (table_name)
