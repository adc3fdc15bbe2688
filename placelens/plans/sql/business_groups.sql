-- Sorted category groups per place (DuckDB dialect).
WITH {{groups}}
SELECT gmap_id, groups FROM groups
