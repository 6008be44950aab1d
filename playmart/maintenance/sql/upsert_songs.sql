WITH starting AS (
    SELECT song_id,
           {'title': title, 'artist_id': artist_id, 'year': year, 'duration': duration} AS old
    FROM build_songs
    QUALIFY row_number() OVER (
        PARTITION BY song_id
        ORDER BY year DESC NULLS LAST, duration DESC NULLS LAST, title DESC NULLS LAST,
                 artist_id DESC NULLS LAST
    ) = 1
), latest AS (
    SELECT song_id,
           {'title': title, 'artist_id': artist_id, 'year': year, 'duration': duration} AS new
    FROM delivered_songs
    WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY landed_at DESC, file_path DESC) = 1
)
SELECT song_id, unnest(coalesce(new, old)),
       CASE WHEN old IS NULL THEN 'inserted'
            WHEN old IS DISTINCT FROM coalesce(new, old) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM starting FULL JOIN latest USING (song_id)
