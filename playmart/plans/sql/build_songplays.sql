SELECT * FROM offered_songplays WHERE songplay_id IS NOT NULL
