SELECT song, artist, min(song_id) AS song_id, count(DISTINCT song_id) AS candidates, plays
FROM missing_catalog_songs
JOIN staging_songs
  ON regexp_replace(trim(lower(nfc_normalize(song)), ' '), ' +', ' ', 'g')
         = regexp_replace(trim(lower(nfc_normalize(title)), ' '), ' +', ' ', 'g')
 AND regexp_replace(trim(lower(nfc_normalize(artist)), ' '), ' +', ' ', 'g')
         = regexp_replace(trim(lower(nfc_normalize(artist_name)), ' '), ' +', ' ', 'g')
WHERE song_id IS NOT NULL
GROUP BY song, artist, plays
