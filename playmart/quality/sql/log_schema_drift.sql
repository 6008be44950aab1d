WITH objects AS (
    SELECT landed_at::DATE AS landed_date, object,
           count(*) OVER (PARTITION BY landed_at::DATE) AS lines
    FROM raw_records
    WHERE feed = 'log' AND object IS NOT NULL
), members AS (
    SELECT landed_date, lines, json_key, lower(json_type(object, '$."' || json_key || '"')) AS kind
    FROM (SELECT *, unnest(list_distinct(json_keys(object))) AS json_key FROM objects)
)
SELECT landed_date, json_key,
       CASE WHEN kind = 'varchar' THEN 'string'
            WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
            ELSE kind END AS json_type,
       count(*) AS records, count(*) / any_value(lines) AS share,
       json_key IN (SELECT json_key FROM feed_columns WHERE feed = 'log') AS is_mapped
FROM members
GROUP BY 1, 2, 3
