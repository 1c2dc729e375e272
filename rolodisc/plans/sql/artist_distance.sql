-- The fewest collaborations from the featured artist to each reachable one.
WITH RECURSIVE credits AS (FROM artist_album SEMI JOIN artists USING (artist_id)),
links AS (
    SELECT DISTINCT a.artist_id, b.artist_id AS other_id
    FROM credits a JOIN credits b USING (album_id)
),
reached (artist_id, hops, source_id) USING KEY (artist_id) AS (
    SELECT artist_id, 0, artist_id FROM artists WHERE lower(name) = 'зорвелла'
    UNION ALL
    SELECT other_id, min(hops) + 1, min(source_id)
    FROM reached JOIN links USING (artist_id)
    WHERE other_id NOT IN (SELECT artist_id FROM recurring.reached)
    GROUP BY other_id
)
SELECT * FROM reached
