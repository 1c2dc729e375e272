-- Albums with the same list of folded titles and durations as an earlier one.
WITH lists AS (
    SELECT album_id, count(*) AS track_count,
           list_sort(list({'title': regexp_replace(trim(lower(title), ' '), ' +', ' ', 'g'),
                           'seconds': duration_seconds})) AS track_list
    FROM tracks
    GROUP BY album_id
    HAVING count(*) > 1
)
SELECT album_id,
       first(album_id) OVER (PARTITION BY track_list ORDER BY release_year, album_id)
           AS original_album_id,
       track_count
FROM lists JOIN albums USING (album_id)
QUALIFY album_id != original_album_id
