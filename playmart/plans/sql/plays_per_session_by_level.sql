SELECT level, sum(plays) / count(*) AS avg_plays_per_session
FROM (SELECT level, session_id, count(*) AS plays FROM counted_plays GROUP BY ALL)
GROUP BY level
