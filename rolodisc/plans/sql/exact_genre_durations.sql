-- The known durations of each genre's tracks, in ascending order.
WITH tagged AS (
    SELECT DISTINCT genre_id, track_id, duration_seconds
    FROM tracks JOIN artist_album USING (album_id) JOIN artist_genre USING (artist_id)
    WHERE duration_seconds IS NOT NULL
)
SELECT genre_id, list(duration_seconds ORDER BY duration_seconds) AS durations
FROM tagged
GROUP BY genre_id
