-- Places whose name holds the whole word 'shop' (DuckDB dialect).
WITH {{business}}
SELECT business_id, name FROM business
WHERE list_contains(regexp_extract_all(lower(name), '[\p{L}\p{N}]+'), 'shop')
