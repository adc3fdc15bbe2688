-- The silver business table (DuckDB dialect).
WITH {{business}}
SELECT * FROM business
