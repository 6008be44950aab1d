SELECT file_path, count(raw) AS records, count(reason) AS bad_records,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
       CASE WHEN count(reason) > 0 THEN 'failed' ELSE 'loaded' END AS status,
       CASE WHEN count(reason) > 0 THEN 0 ELSE count(raw) END AS stored_rows
FROM log_lines
LEFT JOIN (SELECT * FROM judged_records WHERE feed = 'log') USING (file_path, line_no)
GROUP BY file_path
