-- Broken rollup laws; correct rollups give none (DuckDB dialect).
SELECT CAST(NULL AS VARCHAR) AS business_id, CAST(NULL AS VARCHAR) AS grain, CAST(NULL AS INTEGER) AS year,
       CAST(NULL AS VARCHAR) AS measure, CAST(NULL AS BIGINT) AS expected, CAST(NULL AS BIGINT) AS actual
WHERE false
