WITH seen AS (
    SELECT userid, ts, level, date_trunc('month', make_timestamp(ts * 1000))::DATE AS month
    FROM staging_events
    WHERE userid IS NOT NULL AND level IN ('free', 'paid')
      AND ts BETWEEN -62135596800000 AND 253402300799999
), states AS (
    SELECT m.month, bool_or(seen.month = m.month) AS is_active,
           last(level ORDER BY ts, level) FILTER (seen.month < m.month) AS before,
           last(level ORDER BY ts, level) AS after
    FROM (SELECT DISTINCT month FROM seen) AS m JOIN seen ON seen.month <= m.month
    GROUP BY m.month, userid
)
SELECT month, count(*) FILTER (before = 'paid') AS opening,
       count(*) FILTER (before IS NULL AND after = 'paid') AS new_paid,
       count(*) FILTER (before = 'free' AND after = 'paid') AS upgraded,
       count(*) FILTER (before = 'paid' AND after = 'free') AS downgraded,
       count(*) FILTER (after = 'paid') AS closing,
       count(*) FILTER (after = 'paid' AND NOT is_active) AS silent,
       downgraded / nullif(opening, 0) AS churn_rate
FROM states
GROUP BY month
