SELECT * FROM build_songplays
