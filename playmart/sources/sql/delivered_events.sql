-- The good records of the log feed, typed.
SELECT * EXCLUDE (reason, raw) FROM typed_events WHERE reason IS NULL
