-- Distinct albums and tracks, and their mean duration, at four levels of genre and year.
WITH tagged AS (
    SELECT genre_id, release_year, album_id, track_id, duration_seconds
    FROM tracks
    JOIN albums USING (album_id)
    JOIN artist_album USING (album_id)
    JOIN artist_genre USING (artist_id)
),
members AS (
    SELECT 'genre_year' AS grain, * FROM tagged
    UNION SELECT 'genre', * REPLACE (NULL AS release_year) FROM tagged
    UNION SELECT 'year', * REPLACE (NULL AS genre_id) FROM tagged
    UNION SELECT 'all', * REPLACE (NULL AS genre_id, NULL AS release_year) FROM tagged
)
SELECT grain, genre_id, release_year, count(DISTINCT album_id) AS album_count,
       count(*) AS track_count, avg(duration_seconds) AS average_duration
FROM members
GROUP BY ALL
