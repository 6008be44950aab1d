SELECT day, count(*) FILTER (NOT is_added) AS rows_before, count(*) FILTER (is_added) AS rows_added,
       count(*) AS rows_after
FROM (
    SELECT start_time::DATE AS day, false AS is_added FROM build_songplays
    UNION ALL
    SELECT make_timestamp(ts * 1000)::DATE, true
    FROM new_requests LEFT JOIN staging_songs ON song = title AND artist = artist_name
    WHERE page = 'NextSong' AND abs(ts) <= 9e15 AND sessionid IS NOT NULL
)
GROUP BY day
