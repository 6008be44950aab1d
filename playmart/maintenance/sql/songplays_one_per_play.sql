-- The id hashes the request as JSON, in which null fields are left out.
WITH distinct_plays AS (
    SELECT DISTINCT *,
           sha256(json_merge_patch('{}', to_json(struct_update(e, length := length::BIGINT))))
               AS play_id
    FROM staging_events AS e
    WHERE page = 'NextSong' AND ts IS NOT NULL AND sessionid IS NOT NULL
)
SELECT play_id, userid AS user_id, sessionid AS session_id, iteminsession AS item_in_session, ts,
       song_id, artist_id, count(DISTINCT song_id) OVER (PARTITION BY play_id) AS candidates
FROM distinct_plays
LEFT JOIN staging_songs ON song = title AND artist = artist_name AND song_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY play_id ORDER BY abs(duration - length) NULLS LAST, song_id, artist_id NULLS LAST
) = 1
