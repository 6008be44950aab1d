WITH chart AS (
    SELECT week, row_number()
           OVER (PARTITION BY week ORDER BY count(*) DESC, song_id)::INT AS position,
           song_id, count(*) AS plays, count(DISTINCT userid) AS listeners
    FROM (SELECT *, date_trunc('week', day)::DATE AS week FROM dated_plays)
    JOIN song_lookup USING (song, artist)
    GROUP BY week, song_id
    QUALIFY position <= 40
)
SELECT this.*, before.position AS previous_position,
       count(*) OVER (PARTITION BY this.song_id ORDER BY this.week)::INT AS weeks_on_chart
FROM chart AS this
LEFT JOIN chart AS before ON before.song_id = this.song_id AND before.week = this.week - 7
