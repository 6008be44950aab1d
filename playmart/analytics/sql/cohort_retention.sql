WITH visits AS (
    SELECT DISTINCT userid, date_trunc('week', day)::DATE AS week,
           date_trunc('week', min(day) OVER (PARTITION BY userid))::DATE AS cohort_week
    FROM dated_listener_plays
), grid AS (
    SELECT cohort_week, count(DISTINCT userid) AS cohort_users,
           unnest(range(((SELECT max(week) FROM visits) - cohort_week) // 7 + 1))::INT
               AS weeks_since
    FROM visits
    GROUP BY cohort_week
)
SELECT grid.cohort_week, weeks_since, cohort_users, count(userid) AS active_users,
       count(userid) / cohort_users AS retention
FROM grid LEFT JOIN visits
    ON visits.cohort_week = grid.cohort_week AND week = grid.cohort_week + 7 * weeks_since
GROUP BY grid.cohort_week, weeks_since, cohort_users
