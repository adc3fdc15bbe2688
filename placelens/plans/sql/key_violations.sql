-- NULL or repeated natural keys of both raw feeds (DuckDB dialect).
WITH k AS (
    SELECT 'places' AS table_name, [gmap_id] AS key_parts FROM places
    UNION ALL
    SELECT 'reviews', [gmap_id, user_id, CAST("time" AS VARCHAR)] FROM reviews
)
SELECT table_name, key_parts, CAST(count(*) AS BIGINT) AS row_count,
       list_contains(list_transform(key_parts, lambda x: x IS NULL), true) AS has_null
FROM k GROUP BY table_name, key_parts
HAVING count(*) > 1 OR list_contains(list_transform(key_parts, lambda x: x IS NULL), true)
