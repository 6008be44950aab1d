SELECT nullif(agent.app, '') AS app, nullif(agent.system, '') AS system,
       nullif(agent.device, '') AS device,
       count(*) AS plays, count(DISTINCT userid) AS listeners,
       count(*) FILTER (level = 'paid') / count(*) AS paid_share
FROM (
    SELECT *, regexp_extract(
        useragent, '^"?([[:alpha:]]+)/[\d.]+ \(([[:alpha:]]+) [\d.]+; ([[:alpha:]]+)\)',
        ['app', 'system', 'device']
    ) AS agent
    FROM all_plays
)
GROUP BY 1, 2, 3
