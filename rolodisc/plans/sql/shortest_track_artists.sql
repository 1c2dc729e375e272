-- The artists of all tracks tied for the shortest duration.
WITH shortest AS (
    SELECT album_id, title AS track_title, duration_seconds
    FROM tracks
    QUALIFY duration_seconds = min(duration_seconds) OVER ()
)
SELECT DISTINCT name AS artist_name, track_title, duration_seconds
FROM shortest
JOIN albums USING (album_id)
JOIN artist_album USING (album_id)
JOIN artists USING (artist_id)
ORDER BY artist_name
