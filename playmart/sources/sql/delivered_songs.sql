-- The good records of the catalog feed, typed.
SELECT * EXCLUDE (reason) FROM typed_songs WHERE reason IS NULL
