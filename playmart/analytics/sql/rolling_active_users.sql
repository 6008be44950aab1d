WITH visits AS (
    SELECT DISTINCT userid, day AS visited, min(day) OVER (PARTITION BY userid) AS first_day
    FROM dated_listener_plays
)
SELECT day, count(*) FILTER (visited = day) AS daily_users,
       count(DISTINCT userid) FILTER (visited > day - 7) AS weekly_users,
       count(DISTINCT userid) AS monthly_users, count(*) FILTER (first_day = day) AS new_users,
       daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT day FROM dated_listener_plays)
JOIN visits ON visited BETWEEN day - 27 AND day
GROUP BY day
