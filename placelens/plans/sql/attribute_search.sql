-- Places holding the tag 'takeout' with their full tag list (DuckDB dialect).
WITH v AS (
    SELECT gmap_id, lower(regexp_replace(unnest(kv.value), '^{{ws}}+|{{ws}}+$', '', 'g')) AS t
    FROM (SELECT gmap_id, unnest(map_entries(misc)) AS kv FROM places WHERE gmap_id IS NOT NULL)
), tags AS (
    SELECT gmap_id, list_sort(list(DISTINCT t) FILTER (WHERE t IS NOT NULL)) AS tags FROM v GROUP BY gmap_id
)
SELECT gmap_id, tags FROM tags WHERE list_contains(tags, 'takeout')
