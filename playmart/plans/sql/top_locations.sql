SELECT *, total_plays / nullif(active_users, 0) AS avg_plays_per_user
FROM (
    SELECT location, count(DISTINCT user_id) AS active_users, count(*) AS total_plays
    FROM counted_plays
    GROUP BY ALL
)
ORDER BY total_plays DESC, location NULLS LAST
LIMIT 5
