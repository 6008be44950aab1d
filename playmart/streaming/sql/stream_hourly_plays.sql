SELECT date_trunc('hour', moment) AS hour_start, level, count(*) AS plays,
       count(DISTINCT userid) AS listeners
FROM dated_plays
GROUP BY 1, 2
