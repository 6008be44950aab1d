SELECT this.hour_start, this.plays, median(earlier.plays) AS baseline,
       this.plays / nullif(baseline, 0) AS ratio
FROM covered_hours AS this
LEFT JOIN covered_hours AS earlier
    ON date_diff('hour', earlier.hour_start, this.hour_start) IN (168, 336, 504, 672)
GROUP BY this.hour_start, this.plays
