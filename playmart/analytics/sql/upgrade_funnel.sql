WITH first_step AS (
    SELECT userid, min(ts) AS free_at FROM song_requests
    WHERE level = 'free' AND userid IS NOT NULL AND moment IS NOT NULL
    GROUP BY userid
), second_step AS (
    SELECT *, (SELECT min(ts) FROM staging_events AS e
               WHERE e.userid = s.userid AND page = 'Upgrade' AND ts > free_at
                   AND ts <= 9e15) AS viewed_at
    FROM first_step AS s
), third_step AS (
    SELECT *, (SELECT min(ts) FROM staging_events AS e
               WHERE e.userid = s.userid AND page = 'Submit Upgrade' AND ts > viewed_at
                   AND ts <= 9e15)
                   AS submitted_at
    FROM second_step AS s
), fourth_step AS (
    SELECT *, (SELECT min(ts) FROM song_requests AS e
               WHERE e.userid = s.userid AND level = 'paid' AND ts > submitted_at
                   AND ts <= 9e15) AS paid_at
    FROM third_step AS s
)
SELECT date_trunc('month', make_timestamp(free_at * 1000))::DATE AS month, count(*) AS free_users,
       count(viewed_at) AS viewed, count(submitted_at) AS submitted, count(paid_at) AS played_paid,
       avg(submitted_at - free_at) / 86400000 AS mean_days_to_submit
FROM fourth_step
GROUP BY 1
