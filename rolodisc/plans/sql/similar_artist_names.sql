-- Pairs of folded artist names that are one code point apart.
WITH names AS (
    SELECT regexp_replace(trim(lower(name), ' '), ' +', ' ', 'g') AS folded, count(*) AS artists
    FROM artists
    WHERE length(folded) >= 5
    GROUP BY folded
)
SELECT a.folded AS name_a, b.folded AS name_b, a.artists AS artists_a, b.artists AS artists_b
FROM names a JOIN names b ON a.folded < b.folded AND abs(length(a.folded) - length(b.folded)) <= 1
WHERE (a.folded[:2] = b.folded[:2] OR a.folded[-2:] = b.folded[-2:])
  AND list_bool_or([
          a.folded[:i - 1] = b.folded[:i - 1]
          AND (a.folded[i + 1:] IN (b.folded[i + 1:], b.folded[i:])
               OR a.folded[i:] = b.folded[i + 1:])
          FOR i IN range(1, length(a.folded) + 2)
      ])
