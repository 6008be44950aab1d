SELECT start_time, hour(start_time)::INT AS hour, day(start_time)::INT AS day,
       weekofyear(start_time)::INT AS week, month(start_time)::INT AS month,
       year(start_time)::INT AS year, dayofweek(start_time)::INT AS weekday
FROM build_songplays
