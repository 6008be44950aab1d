-- The records of both feeds. `object` is null unless the text is exactly one JSON object.
SELECT *, CASE WHEN json_valid(raw) AND regexp_matches(raw, '^\s*\{') THEN raw END AS object
FROM (
    SELECT 'log' AS feed, file_path, line_no, landed_at, line AS raw FROM log_lines
    UNION ALL
    SELECT 'catalog', file_path, 1, landed_at, content FROM song_files
)
WHERE trim(raw, ' ') <> ''
