-- Attribute sections with sorted distinct values (DuckDB dialect).
WITH e AS (
    SELECT unnest(map_entries(misc)) AS kv FROM places
), v AS (
    SELECT kv.key AS section, regexp_replace(unnest(kv.value), '^{{ws}}+|{{ws}}+$', '', 'g') AS v FROM e
)
SELECT section, list_sort(list(DISTINCT v)) AS attribute_values, CAST(count(DISTINCT v) AS BIGINT) AS value_count
FROM v WHERE v IS NOT NULL AND v <> '' GROUP BY section
