-- Each album's tracks and mean duration once the last line per track has taken effect.
WITH deciding AS (
    FROM catalog_feed
    WHERE target_table = 'tracks' AND track_id IS NOT NULL
      AND (verb = 'delete' OR verb = 'insert' AND album_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY line_id DESC) = 1
),
current_tracks AS (
    SELECT album_id, duration_seconds FROM tracks ANTI JOIN deciding USING (track_id)
    UNION ALL SELECT album_id, duration_seconds FROM deciding WHERE verb = 'insert'
)
SELECT album_id, count(*) AS track_count, avg(duration_seconds) AS average_duration
FROM current_tracks
GROUP BY album_id
