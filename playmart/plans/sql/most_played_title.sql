SELECT title, count(*) AS play_count
FROM counted_plays JOIN build_songs USING (song_id)
GROUP BY ALL
ORDER BY play_count DESC, title NULLS LAST
LIMIT 1
