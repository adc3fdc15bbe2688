-- Reviews whose place key has no place (DuckDB dialect).
SELECT gmap_id, CAST(count(*) AS BIGINT) AS review_rows FROM reviews
WHERE gmap_id IS NOT NULL
  AND gmap_id NOT IN (SELECT gmap_id FROM places WHERE gmap_id IS NOT NULL)
GROUP BY gmap_id
