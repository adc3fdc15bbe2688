-- City derived from each place address (DuckDB dialect).
WITH {{city}}
SELECT gmap_id, address, city FROM city_rows
