-- An erasure covers a listener up to their last request for it, or their last erased row if later.
WITH asked AS (
    SELECT userid, max(epoch_ms(requested_at)) AS asked_ts
    FROM erasure_requests WHERE userid IS NOT NULL GROUP BY userid
), erased AS (
    SELECT userid, count(*) AS erased_rows, max(ts) FILTER (abs(ts) <= 9e15) AS last_ts
    FROM staging_events GROUP BY userid
), arrived AS (
    SELECT DISTINCT * EXCLUDE (file_path, line_no, landed_at), true AS came FROM delivered_events
), judged AS (
    SELECT userid, erased_rows, came,
           coalesce(abs(ts) <= 9e15, false) AND coalesce(ts > greatest(asked_ts, last_ts), true)
               AS is_later
    FROM asked LEFT JOIN erased USING (userid) LEFT JOIN arrived USING (userid)
)
SELECT userid, coalesce(erased_rows, 0) AS rows_erased,
       count(came) FILTER (NOT is_later) AS requests_withheld,
       count(came) FILTER (is_later) AS rows_loaded
FROM judged
GROUP BY userid, erased_rows
