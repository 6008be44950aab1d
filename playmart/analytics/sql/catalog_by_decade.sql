WITH per_song AS (
    SELECT song_id, max(year) AS year, max(duration) AS duration FROM build_songs GROUP BY song_id
), played AS (
    SELECT song_id, count(*) AS song_plays FROM all_plays JOIN song_lookup USING (song, artist)
    GROUP BY song_id
)
SELECT CASE WHEN year > 0 THEN year // 10 * 10 END AS decade, count(*) AS songs,
       count(song_plays) AS played_songs, coalesce(sum(song_plays), 0)::BIGINT AS plays,
       avg(duration) AS mean_duration, plays / (SELECT sum(song_plays) FROM played) AS play_share
FROM per_song LEFT JOIN played USING (song_id)
GROUP BY 1
