WITH RECURSIVE nodes AS (
    SELECT song_id, count(*) OVER () AS n
    FROM (SELECT song_id FROM song_transitions UNION SELECT next_song_id FROM song_transitions)
), scores AS (
    SELECT 0 AS step, song_id, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, song_id, n, 0.15 / n + 0.85 * (received + (1 - sum(received) OVER ()) / n)
    FROM (
        SELECT step, target AS song_id, n, sum(score * probability) AS received
        FROM scores
        JOIN (
            SELECT song_id, next_song_id AS target, probability FROM song_transitions
            UNION ALL
            SELECT song_id, song_id, 0 FROM nodes
        ) USING (song_id)
        WHERE step < 20
        GROUP BY step, target, n
    )
)
SELECT song_id, score FROM scores WHERE step = 20
