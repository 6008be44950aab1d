SELECT grouping(gender, level, month)::INT AS rolled_up, gender, level, month, count(*) AS plays,
       count(DISTINCT userid) AS listeners, count(DISTINCT sessionid) AS sessions
FROM (SELECT *, date_trunc('month', day)::DATE AS month FROM dated_plays)
GROUP BY CUBE (gender, level, month)
HAVING count(*) > 0
