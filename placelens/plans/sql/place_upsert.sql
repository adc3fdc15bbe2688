-- The business table after applying landed place lines: a key's latest
-- valid line replaces its feed rows (DuckDB dialect).
WITH {{validity}}, {{merged_places}}, {{business}}
SELECT * FROM business
