SELECT feed, file_path, line_no, reason, column_name, raw FROM judged_records
WHERE reason IS NOT NULL
