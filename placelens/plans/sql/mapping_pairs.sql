-- Distinct non-blank category-group pairs of the mapping (DuckDB dialect).
SELECT DISTINCT original_category, assigned_group FROM category_map
WHERE original_category IS NOT NULL AND assigned_group IS NOT NULL
  AND regexp_replace(original_category, '^{{ws}}+|{{ws}}+$', '', 'g') <> ''
  AND regexp_replace(assigned_group, '^{{ws}}+|{{ws}}+$', '', 'g') <> ''
