-- The number of artists in every genre.
SELECT name AS genre_name,
       (SELECT count(*) FROM artist_genre WHERE genre_id = genres.genre_id) AS artist_count
FROM genres
ORDER BY artist_count DESC, genre_name
