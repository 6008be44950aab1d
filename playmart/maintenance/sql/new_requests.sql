-- The delivered requests that staging lacks, each once.
SELECT * EXCLUDE (file_path, line_no, landed_at) FROM delivered_events
EXCEPT
SELECT * FROM staging_events
