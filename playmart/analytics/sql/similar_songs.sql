WITH members AS (
    SELECT userid, sessionid, song_id, count(*) OVER (PARTITION BY song_id) AS sessions
    FROM (SELECT DISTINCT userid, sessionid, song_id FROM listener_plays
        JOIN song_lookup USING (song, artist))
), pairs AS (
    SELECT one.song_id, other.song_id AS other_song_id, count(*) AS shared_sessions,
           count(*) / (one.sessions + other.sessions - count(*)) AS similarity
    FROM members AS one JOIN members AS other USING (userid, sessionid)
    WHERE one.song_id <> other.song_id
    GROUP BY one.song_id, other.song_id, one.sessions, other.sessions
    HAVING count(*) >= 2
)
SELECT song_id,
       row_number() OVER (PARTITION BY song_id ORDER BY similarity DESC, other_song_id)::INT
           AS position,
       other_song_id, shared_sessions, similarity
FROM pairs
QUALIFY position <= 10
