-- Pairs of compilations of five or more tracks with a Jaccard similarity of 0.7 or more.
WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY compilation_id) AS size
    FROM (SELECT DISTINCT * FROM compilation_track)
    QUALIFY size >= 5
)
SELECT a.compilation_id, b.compilation_id AS other_compilation_id, count(*) AS shared_tracks,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM links a JOIN links b ON a.track_id = b.track_id AND a.compilation_id < b.compilation_id
GROUP BY a.compilation_id, b.compilation_id, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
