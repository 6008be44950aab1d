-- The JSON objects of the catalog feed, typed, with null for each value that offends.
SELECT reason, file_path, landed_at,
       numbers['num_songs']::INT AS num_songs, texts['artist_id'] AS artist_id,
       numbers['artist_latitude']::DECIMAL(18, 0) AS artist_latitude,
       numbers['artist_longitude']::DECIMAL(18, 0) AS artist_longitude,
       texts['artist_location'] AS artist_location, texts['artist_name'] AS artist_name,
       texts['song_id'] AS song_id, texts['title'] AS title,
       numbers['duration']::DECIMAL(18, 0) AS duration, numbers['year']::INT AS year
FROM judged_records
WHERE feed = 'catalog' AND reason IS DISTINCT FROM 'not_one_object'
