WITH counted AS (
    SELECT artist_id, count(DISTINCT nullif(artist_name, '')) AS names,
           count(DISTINCT song_id) AS songs
    FROM staging_songs
    WHERE artist_id IS NOT NULL
    GROUP BY artist_id
), voted_name AS (
    SELECT artist_id, artist_name AS name FROM staging_songs WHERE artist_name <> '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_name) = 1
), voted_location AS (
    SELECT artist_id, artist_location AS location FROM staging_songs WHERE artist_location <> ''
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_location) = 1
), voted_place AS (
    SELECT artist_id, artist_latitude AS latitude, artist_longitude AS longitude
    FROM staging_songs
    WHERE artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number()
        OVER (PARTITION BY artist_id ORDER BY count(*) DESC, latitude, longitude) = 1
)
SELECT artist_id, name, location, latitude, longitude, names, songs
FROM counted
LEFT JOIN voted_name USING (artist_id)
LEFT JOIN voted_location USING (artist_id)
LEFT JOIN voted_place USING (artist_id)
