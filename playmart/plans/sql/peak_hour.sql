SELECT start_hour::INT AS hour, count(*) AS total_plays
FROM counted_plays
GROUP BY start_hour
ORDER BY total_plays DESC, hour
LIMIT 1
