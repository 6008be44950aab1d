WITH kept AS (
    SELECT location, artist_id, user_id,
           count(DISTINCT user_id) OVER (PARTITION BY location) AS in_location,
           count(DISTINCT user_id) OVER (PARTITION BY artist_id) / count(DISTINCT user_id)
               OVER () AS overall
    FROM counted_plays
    WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND location IS NOT NULL
)
SELECT location,
       row_number() OVER (PARTITION BY location
           ORDER BY count(DISTINCT user_id) DESC, artist_id)::INT AS position,
       artist_id, count(DISTINCT user_id) AS listeners, listeners / in_location AS local_share,
       local_share / overall AS lift
FROM kept
GROUP BY location, artist_id, in_location, overall
QUALIFY position <= 3
