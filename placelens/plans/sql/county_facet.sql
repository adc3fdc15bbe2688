-- Sorted distinct counties (DuckDB dialect).
WITH {{business}}, c AS (SELECT DISTINCT county FROM business WHERE county IS NOT NULL)
SELECT county, CAST(row_number() OVER (ORDER BY county) AS INTEGER) AS position FROM c
