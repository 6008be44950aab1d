WITH chosen AS (
    SELECT title AS song, artist_name AS artist, song_id, artist_id
    FROM delivered_songs
    WHERE song_id IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY title, artist_name ORDER BY song_id, artist_id NULLS LAST) = 1
)
SELECT md5(sessionid::VARCHAR || strftime(start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       start_time, userid AS user_id, sessionid AS session_id, song_id, artist_id
FROM dated_plays JOIN chosen USING (song, artist)
WHERE NOT EXISTS (SELECT 1 FROM staging_songs WHERE title = song AND artist_name = artist)
