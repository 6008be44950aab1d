WITH delivered AS (
    SELECT file_path, json_array(*COLUMNS(* EXCLUDE (file_path, line_no, landed_at))) AS request
    FROM delivered_events
), sole AS (
    SELECT request FROM delivered GROUP BY request HAVING count(DISTINCT file_path) = 1
    EXCEPT
    SELECT json_array(*COLUMNS(*)) FROM staging_events
)
SELECT file_path, count(*) AS records, count(DISTINCT delivered.request) AS requests,
       count(DISTINCT sole.request) AS sole_requests
FROM delivered LEFT JOIN sole ON delivered.request = sole.request
GROUP BY file_path
