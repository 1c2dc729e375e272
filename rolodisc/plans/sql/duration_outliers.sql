-- Durations that are not positive, or over five times off their album's median.
WITH medians AS (
    SELECT album_id, median(duration_seconds::DOUBLE) AS album_median
    FROM tracks
    WHERE duration_seconds > 0
    GROUP BY album_id
    HAVING count(*) >= 5
)
SELECT track_id, album_id, duration_seconds, album_median,
       CASE WHEN duration_seconds <= 0 THEN 'not_positive'
            WHEN duration_seconds > 5 * album_median THEN 'too_long'
            WHEN 5 * duration_seconds::BIGINT < album_median THEN 'too_short' END AS finding
FROM tracks LEFT JOIN medians USING (album_id)
WHERE finding IS NOT NULL
