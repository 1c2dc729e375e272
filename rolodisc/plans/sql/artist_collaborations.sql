-- Pairs of artists with their common albums.
SELECT a.artist_id, b.artist_id AS partner_id, count(DISTINCT album_id) AS shared_albums,
       min(release_year) AS first_year, max(release_year) AS last_year
FROM albums JOIN artist_album a USING (album_id) JOIN artist_album b USING (album_id)
WHERE a.artist_id < b.artist_id
GROUP BY ALL
