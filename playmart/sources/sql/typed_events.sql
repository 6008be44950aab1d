-- The JSON objects of the log feed, typed, with null for each value that offends.
SELECT reason, raw, file_path, line_no, landed_at,
       texts['artist'] AS artist, texts['auth'] AS auth,
       texts['firstname'] AS firstname, texts['gender'] AS gender,
       numbers['iteminsession']::INT AS iteminsession, texts['lastname'] AS lastname,
       numbers['length']::DECIMAL(18, 0) AS length, texts['level'] AS level,
       texts['location'] AS location, texts['method'] AS method, texts['page'] AS page,
       numbers['registration']::BIGINT AS registration, numbers['sessionid']::BIGINT AS sessionid,
       texts['song'] AS song, numbers['status']::INT AS status, numbers['ts']::BIGINT AS ts,
       texts['useragent'] AS useragent, numbers['userid']::BIGINT AS userid
FROM judged_records
WHERE feed = 'log' AND reason IS DISTINCT FROM 'not_one_object'
