-- The least song id for each title and artist name.
SELECT title AS song, artist_name AS artist, min(song_id) AS song_id
FROM staging_songs
WHERE song_id IS NOT NULL
GROUP BY title, artist_name
