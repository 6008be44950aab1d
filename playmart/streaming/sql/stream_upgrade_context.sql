SELECT user_id, upgrade_ts, count(ts) AS plays_before,
       first(song ORDER BY ts DESC, artist DESC NULLS LAST, song DESC NULLS LAST) AS last_song,
       first(artist ORDER BY ts DESC, artist DESC NULLS LAST, song DESC NULLS LAST) AS last_artist
FROM (
    SELECT DISTINCT userid AS user_id, ts AS upgrade_ts
    FROM staging_events
    WHERE page = 'Submit Upgrade' AND userid IS NOT NULL AND ts IS NOT NULL
)
LEFT JOIN listener_plays ON userid = user_id AND ts >= upgrade_ts - 3600000 AND ts < upgrade_ts
GROUP BY user_id, upgrade_ts
