WITH ranked AS (
    SELECT *, row(firstname, lastname, gender, level) AS profile, row_number() OVER (
        PARTITION BY userid
        ORDER BY ts DESC, level DESC NULLS LAST, lastname DESC NULLS LAST,
        firstname DESC NULLS LAST,
                 gender DESC NULLS LAST
    ) AS age
    FROM (SELECT *, true AS is_staged FROM staging_events UNION ALL BY NAME SELECT *
        FROM delivered_events)
    WHERE page = 'NextSong' AND userid IS NOT NULL AND ts IS NOT NULL
), starting AS (
    SELECT userid, arg_min(profile, age) AS started_as FROM ranked WHERE is_staged GROUP BY userid
)
SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level,
       ts AS last_ts,
       CASE WHEN started_as IS NULL THEN 'inserted'
            WHEN started_as IS DISTINCT FROM profile THEN 'updated'
            ELSE 'unchanged' END AS action
FROM ranked LEFT JOIN starting USING (userid)
WHERE age = 1
