-- Yearly sentiment rollup by category group flag (DuckDB dialect).
WITH {{stats}}, {{flags}}, parts AS (
    SELECT f.group_flag, a.year, {{partials}} FROM acc a JOIN flags f USING (business_id)
    WHERE f.group_flag IS NOT NULL GROUP BY ALL
)
SELECT group_flag, year, {{measures}} FROM parts
