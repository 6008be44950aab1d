WITH items AS (
    SELECT sessionid, iteminsession AS item,
           lag(iteminsession, 1, -1) OVER (PARTITION BY sessionid ORDER BY iteminsession) AS before
    FROM staging_events
    WHERE sessionid IS NOT NULL AND iteminsession >= 0
)
SELECT sessionid AS session_id, before + 1 AS first_missing, item - 1 AS last_missing,
       item::BIGINT - before - 1 AS missing
FROM items
WHERE item::BIGINT - before > 1
