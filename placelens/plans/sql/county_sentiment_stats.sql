-- Yearly sentiment rollup by county (DuckDB dialect).
WITH {{stats}}, parts AS (
    SELECT b.county, a.year, {{partials}} FROM acc a JOIN business b USING (business_id) GROUP BY ALL
)
SELECT county, year, {{measures}} FROM parts
