WITH RECURSIVE links AS (
    SELECT DISTINCT one.artist_id, other.artist_id AS other_id
    FROM staging_songs AS one JOIN staging_songs AS other USING (artist_name)
    WHERE artist_name <> '' AND one.artist_id <> other.artist_id
), reachable AS (
    SELECT artist_id, artist_id AS reached FROM staging_songs WHERE artist_id IS NOT NULL
    UNION
    SELECT reachable.artist_id, other_id FROM reachable JOIN links ON links.artist_id = reached
)
SELECT artist_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size
FROM reachable
GROUP BY artist_id
