-- Artists credited on no album of 2020.
SELECT name
FROM artists
WHERE artist_id NOT IN (
    SELECT artist_id FROM artist_album JOIN albums USING (album_id) WHERE release_year = 2020
)
