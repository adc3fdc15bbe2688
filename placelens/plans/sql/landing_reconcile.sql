-- Lines landed, valid, malformed and blank per landing (DuckDB dialect).
WITH {{validity}}
SELECT file_name, landed_at AT TIME ZONE 'UTC' AS landed_at, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE is_valid) AS BIGINT) AS valid_lines,
       CAST(count(*) FILTER (WHERE NOT is_valid) AS BIGINT) AS malformed_lines,
       CAST(count(*) FILTER (WHERE regexp_replace(line, '^{{ws}}+|{{ws}}+$', '', 'g') = '') AS BIGINT) AS blank_lines
FROM validity GROUP BY file_name, landed_at
