-- Every hour of the dates from the first play's to the last's, with its plays.
SELECT hour_start, count(ts) AS plays
FROM (
    SELECT unnest(range(min(day)::TIMESTAMP, (max(day) + 1)::TIMESTAMP, INTERVAL 1 HOUR))
           AS hour_start
    FROM dated_plays
)
LEFT JOIN dated_plays ON date_trunc('hour', moment) = hour_start
GROUP BY hour_start
