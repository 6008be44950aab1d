WITH kept AS (
    SELECT artist_id, user_id, date_trunc('month', start_time)::DATE AS month,
           date_trunc('month', min(start_time) OVER (PARTITION BY artist_id, user_id))::DATE
               AS first_month
    FROM build_songplays
    WHERE artist_id IS NOT NULL
), monthly AS (
    SELECT artist_id, month, count(*) AS total_plays, count(DISTINCT user_id) AS listeners,
           count(DISTINCT user_id) FILTER (month = first_month) AS new_listeners,
           count(*) / sum(count(*)) OVER (PARTITION BY month) AS play_share
    FROM kept
    GROUP BY artist_id, month
)
SELECT this.*, this.total_plays / before.total_plays AS growth
FROM monthly AS this
LEFT JOIN monthly AS before
    ON before.artist_id = this.artist_id AND before.month + INTERVAL 1 MONTH = this.month
