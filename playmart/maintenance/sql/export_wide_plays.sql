WITH one_user AS (
    SELECT * FROM build_users
    QUALIFY row_number() OVER (
        PARTITION BY user_id, level
            ORDER BY first_name NULLS LAST, last_name NULLS LAST, gender NULLS LAST
    ) = 1
), one_song AS (
    SELECT song_id, title, year AS release_year FROM build_songs
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY title NULLS LAST, year NULLS LAST) = 1
), one_artist AS (
    SELECT artist_id, name AS artist_name, location AS artist_location FROM build_artists
    QUALIFY row_number()
        OVER (PARTITION BY artist_id ORDER BY name NULLS LAST, location NULLS LAST) = 1
)
SELECT songplay_id, start_time, user_id, level, song_id, artist_id, first_name, last_name, gender,
       title,
       release_year, artist_name, artist_location, year(start_time)::INT AS year,
       month(start_time)::INT AS month, dayofweek(start_time)::INT AS weekday,
       hour(start_time)::INT AS hour
FROM build_songplays
LEFT JOIN one_user USING (user_id, level)
LEFT JOIN one_song USING (song_id)
LEFT JOIN one_artist USING (artist_id)
