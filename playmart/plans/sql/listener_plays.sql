SELECT * FROM all_plays WHERE userid IS NOT NULL
