-- A request is in the first build if it was staged from the start, and else in the second.
WITH came AS (
    SELECT file_path, page, sessionid, ts, json_array(*COLUMNS(* EXCLUDE (file_path))) AS request
    FROM (SELECT * FROM staging_events
          UNION ALL BY NAME SELECT * EXCLUDE (line_no, landed_at) FROM delivered_events)
), built AS (
    SELECT sessionid, make_timestamp(ts // 1000 * 1000000) AS start_time, file_path,
           min(CASE WHEN file_path IS NULL THEN 1 ELSE 2 END) OVER (PARTITION BY request) AS build
    FROM came
    WHERE page = 'NextSong' AND abs(ts) <= 9223372036854999 AND sessionid IS NOT NULL
)
SELECT md5(sessionid::VARCHAR || strftime(start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       build::BIGINT AS build_no, file_path, count(*) AS records
FROM built
GROUP BY ALL
