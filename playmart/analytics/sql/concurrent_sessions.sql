-- The count can only peak at midnight or when a session starts.
WITH spans AS (
    SELECT min(start_time) AS first_time, max(start_time) AS last_time
    FROM dated_listener_plays
    GROUP BY userid, sessionid
), moments AS (
    SELECT first_time AS peak_time FROM spans UNION SELECT day::TIMESTAMP FROM dated_listener_plays
)
SELECT peak_time::DATE AS day, count(*) AS peak_sessions, peak_time
FROM moments JOIN spans ON peak_time BETWEEN first_time AND last_time
GROUP BY peak_time
QUALIFY row_number() OVER (PARTITION BY peak_time::DATE ORDER BY count(*) DESC, peak_time) = 1
