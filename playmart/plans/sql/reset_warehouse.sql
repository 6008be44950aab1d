SELECT table_name, column_names, key_column, rows_before::BIGINT AS rows_before,
       0::BIGINT AS rows_after
FROM (VALUES
    ('staging_events',
     'artist,auth,firstname,gender,iteminsession,lastname,length,level,location,method,page,'
         || 'registration,sessionid,song,status,ts,useragent,userid',
     NULL, (SELECT count(*) FROM staging_events)),
    ('staging_songs',
     'num_songs,artist_id,artist_latitude,artist_longitude,artist_location,artist_name,song_id,'
         || 'title,duration,year',
     NULL, (SELECT count(*) FROM staging_songs)),
    ('songplays',
        'songplay_id,start_time,user_id,level,song_id,artist_id,session_id,location,useragent',
     'songplay_id', NULL),
    ('users', 'user_id,first_name,last_name,gender,level', 'user_id', NULL),
    ('songs', 'song_id,title,artist_id,year,duration', 'song_id', NULL),
    ('artists', 'artist_id,name,location,latitude,longitude', 'artist_id', NULL),
    ('time', 'start_time,hour,day,week,month,year,weekday', 'start_time', NULL)
) AS tables (table_name, column_names, key_column, rows_before)
