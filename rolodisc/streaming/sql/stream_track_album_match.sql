-- Track lines of albums that are not stored, with the lowest album line sent within an hour.
WITH lines AS (
    FROM catalog_feed ANTI JOIN albums USING (album_id)
    WHERE verb = 'insert' AND album_id IS NOT NULL AND sent_at IS NOT NULL
)
SELECT track.line_id, track.album_id, min(album.line_id) AS album_line_id,
       if(count(album.line_id) > 0, 'matched', 'unmatched') AS status
FROM lines track
LEFT JOIN lines album
  ON album.target_table = 'albums' AND album.album_id = track.album_id
 AND album.sent_at BETWEEN track.sent_at - INTERVAL 1 HOUR AND track.sent_at + INTERVAL 1 HOUR
WHERE track.target_table = 'tracks'
GROUP BY track.line_id, track.album_id
