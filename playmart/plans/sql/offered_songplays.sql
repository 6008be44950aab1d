-- The fact before rows with a null key are refused.
SELECT md5(sessionid::VARCHAR || strftime(start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       start_time, userid AS user_id, level, song_id, artist_id, sessionid AS session_id,
       location, useragent
FROM song_requests
LEFT JOIN staging_songs ON song = title AND artist = artist_name
