-- The artists left once those with equal folded names are merged, with their links.
WITH merges AS (
    SELECT artist_id,
           if(folded = '', artist_id, min(artist_id) OVER (PARTITION BY folded)) AS survivor_id
    FROM (SELECT *, regexp_replace(trim(lower(name), ' '), ' +', ' ', 'g') AS folded FROM artists)
)
SELECT survivor_id AS artist_id, name,
       count(DISTINCT merges.artist_id) AS merged_count,
       count(DISTINCT genre_id) AS genre_count,
       count(DISTINCT album_id) AS album_count
FROM merges
LEFT JOIN artist_genre USING (artist_id)
LEFT JOIN artist_album USING (artist_id)
JOIN artists survivor ON survivor.artist_id = survivor_id
GROUP BY survivor_id, name
