-- Weighted PageRank over shared albums after twenty iterations.
WITH RECURSIVE links AS (
    SELECT a.artist_id, b.artist_id AS other_id,
           count(DISTINCT album_id)
               / sum(count(DISTINCT album_id)) OVER (PARTITION BY a.artist_id) AS share
    FROM artist_album a JOIN artist_album b USING (album_id)
    WHERE a.artist_id != b.artist_id
    GROUP BY a.artist_id, b.artist_id
),
nodes AS (
    SELECT artist_id, count(*) AS collaborator_count, count(*) OVER () AS total
    FROM links
    GROUP BY artist_id
),
scores (iteration, artist_id, total, score) AS (
    SELECT 0, artist_id, total, 1 / total FROM nodes
    UNION ALL
    SELECT iteration + 1, other_id, total, 0.15 / total + 0.85 * sum(score * share)
    FROM scores JOIN links USING (artist_id)
    WHERE iteration < 20
    GROUP BY iteration, other_id, total
)
SELECT artist_id, collaborator_count, score
FROM scores JOIN nodes USING (artist_id)
WHERE iteration = 20
