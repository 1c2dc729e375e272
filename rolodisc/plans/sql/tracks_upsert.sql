-- All tracks after the latest usable insert line per key has replaced or added its row.
WITH lines AS (
    SELECT * FROM catalog_feed WHERE verb = 'insert' AND length(rtrim(title, ' ')) <= 255
),
merged_albums AS (
    SELECT album_id FROM albums
    UNION SELECT album_id FROM lines WHERE target_table = 'albums' AND release_year IS NOT NULL
),
latest AS (
    SELECT track_id, title[:255] AS title, duration_seconds, album_id
    FROM lines SEMI JOIN merged_albums USING (album_id)
    WHERE target_table = 'tracks' AND track_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY line_id DESC) = 1
),
changed AS (FROM latest EXCEPT SELECT track_id, title, duration_seconds, album_id FROM tracks)
SELECT *, if(track_id IN (SELECT track_id FROM tracks), 'updated', 'inserted') AS outcome
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM tracks ANTI JOIN changed USING (track_id)
