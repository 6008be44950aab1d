WITH outcomes AS (
    SELECT *, coalesce(min(step_no) FILTER (refused_rows > 0) OVER (), 8) AS failed_step
    FROM table_sizes
)
SELECT step_no, table_name,
       CASE WHEN step_no < failed_step THEN 'committed'
            WHEN step_no = failed_step THEN 'failed'
            ELSE 'not_run' END AS status,
       refused_rows AS null_keys,
       CASE WHEN step_no < failed_step THEN row_count ELSE 0 END AS stored_rows
FROM outcomes
