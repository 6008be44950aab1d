SELECT song_id, next_song_id, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY song_id) AS probability
FROM (
    SELECT song_id,
           lead(song_id) OVER (PARTITION BY userid, sessionid ORDER BY ts, song_id) AS next_song_id
    FROM listener_plays JOIN song_lookup USING (song, artist)
)
WHERE song_id <> next_song_id
GROUP BY song_id, next_song_id
