-- The mean track duration of every album that has tracks.
SELECT any_value(albums.title) AS album_title, avg(duration_seconds) AS average_duration
FROM tracks JOIN albums USING (album_id)
GROUP BY album_id
ORDER BY album_title
