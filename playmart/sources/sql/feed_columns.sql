-- Each feed's columns with the JSON key that fills them, their kind and their length limit.
SELECT 'log' AS feed, column_no, name, regexp_extract(json_path, '\[''(.*)''\]', 1) AS json_key,
       kind, max_length
FROM (VALUES
    (1, 'artist', 'text', 500), (2, 'auth', 'text', NULL), (3, 'firstname', 'text', NULL),
    (4, 'gender', 'text', NULL), (5, 'iteminsession', 'int', NULL), (6, 'lastname', 'text', NULL),
    (7, 'length', 'decimal', NULL), (8, 'level', 'text', NULL), (9, 'location', 'text', NULL),
    (10, 'method', 'text', NULL), (11, 'page', 'text', NULL), (12, 'registration', 'bigint', NULL),
    (13, 'sessionid', 'bigint', NULL), (14, 'song', 'text', 500), (15, 'status', 'int', NULL),
    (16, 'ts', 'bigint', NULL), (17, 'useragent', 'text', NULL), (18, 'userid', 'bigint', NULL)
) AS columns (column_no, name, kind, max_length)
JOIN log_paths USING (column_no)
UNION ALL
SELECT 'catalog', column_no, name, name, kind, max_length
FROM (VALUES
    (1, 'num_songs', 'int', NULL), (2, 'artist_id', 'text', 255),
    (3, 'artist_latitude', 'decimal', NULL), (4, 'artist_longitude', 'decimal', NULL),
    (5, 'artist_location', 'text', 500), (6, 'artist_name', 'text', 500),
    (7, 'song_id', 'text', 255),
    (8, 'title', 'text', 500), (9, 'duration', 'decimal', NULL), (10, 'year', 'int', NULL)
) AS columns (column_no, name, kind, max_length)
