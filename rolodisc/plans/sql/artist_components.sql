-- Artists connected by chains of shared albums.
WITH RECURSIVE credits AS (FROM artist_album SEMI JOIN artists USING (artist_id)),
links AS (
    SELECT DISTINCT a.artist_id, b.artist_id AS other_id
    FROM credits a JOIN credits b USING (album_id)
),
reached (artist_id, origin_id) AS (
    SELECT artist_id, artist_id FROM artists
    UNION
    SELECT other_id, origin_id FROM reached JOIN links USING (artist_id) WHERE origin_id < other_id
)
SELECT artist_id, min(origin_id) AS component_id,
       count(*) OVER (PARTITION BY min(origin_id)) AS component_size
FROM reached
GROUP BY artist_id
