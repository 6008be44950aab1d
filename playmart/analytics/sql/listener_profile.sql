WITH counted AS (
    SELECT *, count(artist) OVER (PARTITION BY userid, artist) AS artist_plays,
           count(*) OVER (PARTITION BY userid, hour_of_day) AS hour_plays
    FROM listener_plays
)
SELECT userid AS user_id, count(*) AS plays, count(DISTINCT sessionid) AS sessions,
       count(DISTINCT ts - (ts % 86400000 + 86400000) % 86400000) AS active_days, count(DISTINCT artist) AS artists,
       first(artist ORDER BY artist_plays DESC, artist) AS top_artist,
       nullif(max(artist_plays), 0) / count(*) AS top_artist_share,
       first(hour_of_day ORDER BY hour_plays DESC, hour_of_day)::INT AS top_hour,
       count(*) FILTER (level = 'paid') / count(*) AS paid_share
FROM counted
GROUP BY userid
