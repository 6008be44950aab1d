SELECT table_name, row_count, distinct_keys, refused_rows FROM table_sizes WHERE step_no > 2
