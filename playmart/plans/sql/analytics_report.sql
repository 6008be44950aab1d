SELECT 'most_played_song' AS section, song_id AS subject, title, songs_played AS row_count,
       NULL::BIGINT AS active_users, NULL::DOUBLE AS value
FROM most_played_song
UNION ALL
SELECT 'peak_hour', printf('%02d:00', hour), NULL, total_plays, NULL, NULL FROM peak_hour
UNION ALL
SELECT 'top_locations', location, NULL, total_plays, active_users, avg_plays_per_user
FROM top_locations
UNION ALL
SELECT 'plays_per_session_by_level', level, NULL, NULL, NULL, avg_plays_per_session
FROM plays_per_session_by_level
UNION ALL
SELECT 'mean_return_gap', NULL, NULL, NULL, NULL, gap_in_days FROM mean_return_gap
