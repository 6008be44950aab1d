SELECT * FROM song_requests WHERE ts IS NOT NULL AND sessionid IS NOT NULL
