SELECT song, artist, count(*) AS plays, row_number() OVER ranking AS position,
       sum(count(*)) OVER ranking / sum(count(*)) OVER () AS cumulative_share
FROM all_plays
WHERE song IS NOT NULL AND artist IS NOT NULL
GROUP BY song, artist
WINDOW ranking AS (ORDER BY count(*) DESC, artist, song)
