SELECT * FROM listener_plays WHERE moment IS NOT NULL
