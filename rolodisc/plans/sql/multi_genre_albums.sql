-- Distinct titles of the albums that credit an artist of several genres.
SELECT DISTINCT title AS album_title
FROM albums JOIN artist_album USING (album_id) JOIN artist_genre USING (artist_id)
GROUP BY album_id, title, artist_id
HAVING count(*) > 1
