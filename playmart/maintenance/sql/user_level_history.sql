WITH sightings AS (
    SELECT userid, ts, moment, level, count(*) AS plays,
           level IS DISTINCT FROM lag(level)
               OVER (PARTITION BY userid ORDER BY ts, level) AS is_change
    FROM song_requests
    WHERE userid IS NOT NULL AND moment IS NOT NULL AND level IS NOT NULL
    GROUP BY userid, ts, moment, level
), numbered AS (
    SELECT *, sum(is_change::INT) OVER (PARTITION BY userid ORDER BY ts, level)::INT AS version
    FROM sightings
)
SELECT userid AS user_id, version, level, min(moment) AS valid_from,
       lead(min(moment)) OVER versions AS valid_to,
       lead(version) OVER versions IS NULL AS is_current,
       sum(plays)::BIGINT AS plays
FROM numbered
GROUP BY userid, version, level
WINDOW versions AS (PARTITION BY userid ORDER BY version)
