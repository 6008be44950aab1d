-- The key of every row that is offered to a star table, as text.
SELECT 'songplays' AS table_name, songplay_id AS key_value FROM offered_songplays
UNION ALL
SELECT 'users', userid::VARCHAR
FROM (SELECT DISTINCT userid, firstname, lastname, gender, level FROM song_requests)
UNION ALL
SELECT 'songs', song_id
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM staging_songs)
UNION ALL
SELECT 'artists', artist_id
FROM (
    SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
    FROM staging_songs
)
UNION ALL
SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S') FROM build_songplays
