SELECT file_path, texts['song_id'] AS song_id, texts['artist_id'] AS artist_id,
       try_cast(numbers['artist_latitude'] AS DECIMAL(18, 5)) AS artist_latitude,
       try_cast(numbers['artist_longitude'] AS DECIMAL(18, 5)) AS artist_longitude,
       try_cast(numbers['duration'] AS DECIMAL(18, 5)) AS duration
FROM judged_records
WHERE feed = 'catalog' AND reason IS NULL
  AND coalesce(greatest(abs(numbers['artist_latitude']), abs(numbers['artist_longitude']),
                        abs(numbers['duration'])), 0) < 9999999999999.999995
