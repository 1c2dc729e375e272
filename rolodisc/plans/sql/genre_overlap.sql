-- Confidence and lift for every ordered pair of genres that share an artist.
WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY genre_id) AS size
    FROM (SELECT DISTINCT * FROM artist_genre)
)
SELECT a.genre_id, b.genre_id AS other_genre_id, count(*) AS shared_artists,
       count(*) / a.size AS confidence,
       count(*) / a.size / (b.size / (SELECT count(DISTINCT artist_id) FROM artist_genre)) AS lift
FROM links a JOIN links b ON a.artist_id = b.artist_id AND a.genre_id != b.genre_id
GROUP BY a.genre_id, b.genre_id, a.size, b.size
