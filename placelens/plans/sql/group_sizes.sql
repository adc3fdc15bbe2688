-- Categories the mapping assigns to each group, zero-filled (DuckDB dialect).
WITH pairs AS (
    SELECT DISTINCT original_category, assigned_group FROM category_map
    WHERE original_category IS NOT NULL AND assigned_group IS NOT NULL
      AND regexp_replace(original_category, '^{{ws}}+|{{ws}}+$', '', 'g') <> ''
      AND regexp_replace(assigned_group, '^{{ws}}+|{{ws}}+$', '', 'g') <> ''
)
SELECT g.group_name, CAST(count(DISTINCT p.original_category) AS BIGINT) AS categories
FROM group_seeds g LEFT JOIN pairs p ON p.assigned_group = g.group_name
GROUP BY g.group_name
