-- Tracks of one lead artist and folded title, chained by durations at most two seconds apart.
WITH RECURSIVE recordings AS (
    SELECT track_id, min(artist_id) AS lead_id, duration_seconds::BIGINT AS seconds,
           regexp_replace(trim(lower(title), ' '), ' +', ' ', 'g') AS folded
    FROM tracks JOIN artist_album USING (album_id)
    WHERE folded != ''
    GROUP BY ALL
),
links AS (
    SELECT a.track_id, b.track_id AS other_id
    FROM recordings a JOIN recordings b USING (lead_id, folded)
    WHERE abs(a.seconds - b.seconds) <= 2
),
reached (track_id, origin_id) AS (
    SELECT track_id, track_id FROM recordings
    UNION
    SELECT other_id, origin_id FROM reached JOIN links USING (track_id) WHERE origin_id < other_id
)
SELECT track_id, min(origin_id) AS keep_track_id,
       count(*) OVER (PARTITION BY min(origin_id)) AS group_size
FROM reached
GROUP BY track_id
QUALIFY group_size > 1
