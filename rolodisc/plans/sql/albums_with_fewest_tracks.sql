-- All albums tied for the lowest number of tracks.
WITH smallest AS (
    SELECT album_id, count(*) AS track_count
    FROM tracks
    GROUP BY album_id
    QUALIFY rank() OVER (ORDER BY count(*)) = 1
)
SELECT title AS album_title, track_count
FROM smallest JOIN albums USING (album_id)
ORDER BY album_title
