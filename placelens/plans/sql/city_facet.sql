-- Sorted distinct cities (DuckDB dialect).
WITH {{business}}, c AS (SELECT DISTINCT city FROM business WHERE city IS NOT NULL)
SELECT city, CAST(row_number() OVER (ORDER BY city) AS INTEGER) AS position FROM c
