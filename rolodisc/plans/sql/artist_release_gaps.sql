-- The stretches without an album between an artist's active years.
WITH years AS (
    SELECT DISTINCT artist_id, release_year FROM artist_album JOIN albums USING (album_id)
)
SELECT a.artist_id, a.release_year + 1 AS gap_start, min(b.release_year) - 1 AS gap_end,
       min(b.release_year)::BIGINT - a.release_year - 1 AS gap_years
FROM years a JOIN years b ON a.artist_id = b.artist_id AND a.release_year < b.release_year
GROUP BY a.artist_id, a.release_year
HAVING gap_years > 0
