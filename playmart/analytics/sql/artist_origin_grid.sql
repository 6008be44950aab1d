WITH homes AS (
    SELECT artist_id, first((latitude, longitude) ORDER BY latitude, longitude)
               FILTER (latitude IS NOT NULL AND longitude IS NOT NULL) AS place
    FROM build_artists
    GROUP BY artist_id
)
SELECT (floor(place[1] / 10) * 10)::BIGINT AS cell_latitude,
       (floor(place[2] / 10) * 10)::BIGINT AS cell_longitude,
       count(DISTINCT artist_id) AS artists, count(session_id) AS total_plays,
       count(DISTINCT user_id) AS listeners
FROM homes LEFT JOIN counted_plays USING (artist_id)
GROUP BY 1, 2
