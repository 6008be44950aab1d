-- DuckDB counts edits in bytes, so each pair is first respelt in an alphabet of one-byte
-- characters.
WITH pairs AS (
    SELECT *, array_to_string(list_distinct(string_split(song || title, '')), '') AS alphabet,
           array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS bytes
    FROM missing_catalog_songs
    JOIN staging_songs ON artist_name = artist
    WHERE song_id IS NOT NULL AND abs(length(song) - length(title)) <= 2
), measured AS (
    SELECT *, levenshtein(translate(song, alphabet, bytes), translate(title, alphabet, bytes))::INT
           AS edits
    FROM pairs
)
SELECT song, artist, song_id, title, edits, plays
FROM measured
WHERE edits <= 2
QUALIFY row_number() OVER (PARTITION BY song, artist ORDER BY edits, song_id, title) = 1
