SELECT * FROM all_plays WHERE moment IS NOT NULL
