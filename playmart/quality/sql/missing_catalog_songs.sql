SELECT song, artist, count(*) AS plays, count(DISTINCT userid) AS listeners,
       min(start_time) AS first_played, max(start_time) AS last_played,
       EXISTS (SELECT 1 FROM staging_songs WHERE artist_name = artist) AS artist_known
FROM dated_plays
WHERE song IS NOT NULL AND artist IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM staging_songs WHERE title = song AND artist_name = artist)
GROUP BY song, artist
