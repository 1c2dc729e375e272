-- Per release year and word: the tracks whose title has the word, and all tracks of that year.
WITH titles AS (
    SELECT release_year, count(*) OVER (PARTITION BY release_year) AS year_tracks,
           list_distinct(regexp_extract_all(lower(tracks.title), '[\p{L}\p{N}]+')) AS words
    FROM tracks JOIN albums USING (album_id)
)
SELECT release_year, word, count(*) AS track_count, year_tracks
FROM (SELECT *, unnest(words) AS word FROM titles)
GROUP BY ALL
