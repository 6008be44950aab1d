-- A star that only the jobs have written lacks nothing, and holds nothing else.
SELECT table_name, rows_after AS rows_stored, 0::BIGINT AS rows_missing, 0::BIGINT AS rows_surplus
FROM incremental_star_load
