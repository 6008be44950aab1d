WITH matched AS (
    SELECT *, moment IS NOT NULL AND sessionid IS NOT NULL AS is_play,
           (SELECT count(*) FROM staging_songs WHERE title = song AND artist_name = artist)
               AS matches
    FROM song_requests
)
SELECT day, count(*) AS logged, count(*) FILTER (NOT is_play) AS refused,
       count(*) FILTER (is_play AND matches = 0) AS unmatched,
       count(*) FILTER (is_play AND matches > 1) AS multiplied,
       coalesce(sum(greatest(matches, 1)) FILTER (is_play), 0)::BIGINT AS fact_rows,
       count(DISTINCT (sessionid, second)) FILTER (is_play) AS distinct_ids,
       avg((matches > 0)::INT) FILTER (is_play) AS match_rate
FROM matched
GROUP BY day
