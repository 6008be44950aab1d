SELECT day, count(*) FILTER (landed_at < day + 2) AS on_time,
       count(*) FILTER (landed_at >= day + 2) AS late,
       max(floor(epoch_us(landed_at) / 1000)::BIGINT - ts) AS max_delay_ms
FROM (SELECT *, make_timestamp(ts * 1000)::DATE AS day
      FROM delivered_events WHERE abs(ts) <= 9e15)
WHERE page = 'NextSong' AND sessionid IS NOT NULL
GROUP BY day
