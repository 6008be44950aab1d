WITH cells AS (
    SELECT 'log' AS feed, * FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_events)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'catalog', * FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_songs)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
)
SELECT CASE feed WHEN 'log' THEN 'staging_events' ELSE 'staging_songs' END AS table_name,
       name AS column_name, count(cells.name) AS row_count,
       count(cells.name) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
       CASE WHEN kind = 'text' THEN count(*) FILTER (trim(value, ' ') = '') END AS blank_count,
       CASE WHEN kind = 'text' THEN max(length(value))::INT END AS max_length,
       min(CASE WHEN kind <> 'text' THEN value::DECIMAL(20, 0) END) AS min_value,
       max(CASE WHEN kind <> 'text' THEN value::DECIMAL(20, 0) END) AS max_value
FROM feed_columns LEFT JOIN cells USING (feed, name)
GROUP BY feed, name, kind
