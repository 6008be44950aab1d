SELECT DISTINCT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level
FROM song_requests
WHERE userid IS NOT NULL
