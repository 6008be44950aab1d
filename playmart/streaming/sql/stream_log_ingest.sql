WITH numbered AS (
    SELECT file_path, line_no, row_number() OVER (
        PARTITION BY artist, auth, firstname, gender, iteminsession, lastname, length, level,
        location, method,
                     page, registration, sessionid, song, status, ts, useragent, userid
        ORDER BY landed_at, file_path, line_no
    ) AS copy_no
    FROM delivered_events
)
SELECT file_path, count(*) FILTER (copy_no = 1) AS stored, count(*) FILTER (copy_no > 1) AS repeats,
       count(reason) AS rejected
FROM log_lines
LEFT JOIN numbered USING (file_path, line_no)
LEFT JOIN (SELECT * FROM load_rejects WHERE feed = 'log') USING (file_path, line_no)
GROUP BY file_path
