SELECT DISTINCT song_id, title, artist_id, year, duration FROM staging_songs
WHERE song_id IS NOT NULL
