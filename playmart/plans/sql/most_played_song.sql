SELECT song_id, title, count(*) AS songs_played
FROM counted_plays JOIN build_songs USING (song_id)
GROUP BY ALL
ORDER BY songs_played DESC, song_id, title NULLS LAST
LIMIT 1
