SELECT song_id,
       row_number() OVER (PARTITION BY song_id ORDER BY transitions DESC, next_song_id)::INT
           AS position,
       next_song_id, transitions, probability
FROM song_transitions
QUALIFY position <= 5
