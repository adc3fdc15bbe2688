map_pairs AS (
    SELECT DISTINCT regexp_replace(original_category, '^{{ws}}+|{{ws}}+$', '', 'g') AS category,
                    regexp_replace(assigned_group, '^{{ws}}+|{{ws}}+$', '', 'g') AS assigned_group
    FROM category_map
    WHERE original_category IS NOT NULL AND assigned_group IS NOT NULL
      AND regexp_replace(original_category, '^{{ws}}+|{{ws}}+$', '', 'g') <> ''
      AND regexp_replace(assigned_group, '^{{ws}}+|{{ws}}+$', '', 'g') <> ''
), place_cats AS (
    SELECT DISTINCT gmap_id, category FROM (
        SELECT gmap_id, regexp_replace(unnest(category), '^{{ws}}+|{{ws}}+$', '', 'g') AS category
        FROM places WHERE gmap_id IS NOT NULL)
    WHERE category IS NOT NULL AND category <> ''
), groups AS (
    SELECT c.gmap_id, list_sort(list(DISTINCT coalesce(m.assigned_group, 'Uncategorized'))) AS groups
    FROM place_cats c LEFT JOIN map_pairs m ON c.category = m.category
    GROUP BY c.gmap_id
)
