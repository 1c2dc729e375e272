-- Artists whose id is not the id of an album of 2020.
SELECT name
FROM artists
WHERE NOT EXISTS (FROM albums WHERE album_id = artist_id AND release_year = 2020)
