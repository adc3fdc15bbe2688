-- Ten group flags per place with category entries (DuckDB dialect).
WITH {{business}}
SELECT * FROM category
