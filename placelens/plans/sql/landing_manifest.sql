-- Landed files, latest landing only (DuckDB dialect).
WITH latest AS (SELECT file_name, max(landed_at) AS landed_at FROM feed_lines GROUP BY file_name)
SELECT f.file_name, first(f.feed) AS feed, CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(strlen(f.line) + 1) AS BIGINT) AS bytes, f.landed_at AT TIME ZONE 'UTC' AS landed_at
FROM feed_lines f JOIN latest l ON f.file_name = l.file_name AND f.landed_at = l.landed_at
GROUP BY f.file_name, f.landed_at
