SELECT hour_of_day::INT AS hour, count(*) AS total_plays,
       row_number() OVER (ORDER BY count(*) DESC, hour_of_day)::INT AS position
FROM counted_plays
GROUP BY hour_of_day
