SELECT table_name, key_value, count(*) AS row_count
FROM offered_keys
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
