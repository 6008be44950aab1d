-- Day 0 was a Thursday.
WITH played AS (
    SELECT *, (ts - (ts % 86400000 + 86400000) % 86400000) // 86400000 AS day_number,
           ((day_number + 4) % 7 + 7) % 7 * 24 + hour_of_day AS cell
    FROM all_plays
), dates AS (
    SELECT ((first + 4) % 7 + 7) % 7 AS day_of_week, (last - first) // 7 + 1 AS dates
    FROM (SELECT min(day_number) + unnest(range(7)) AS first, max(day_number) AS last FROM played)
    WHERE first <= last
)
SELECT (cell // 24)::INT AS weekday, (cell % 24)::INT AS hour, count(ts) AS plays,
       count(DISTINCT userid) AS listeners, count(ts) / min(dates) AS mean_plays
FROM range(168) AS cells (cell)
LEFT JOIN played USING (cell)
LEFT JOIN dates ON day_of_week = cell // 24
GROUP BY cell
