-- A row for each play and catalog match, as in the fact, but also for plays beyond the calendar.
SELECT userid AS user_id, sessionid AS session_id, level, location, song_id, artist_id, hour_of_day,
       start_hour
FROM all_plays
LEFT JOIN staging_songs ON song = title AND artist = artist_name
