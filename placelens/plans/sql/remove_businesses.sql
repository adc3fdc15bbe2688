-- Outcome of removing every place key seen in the feeds (DuckDB dialect).
WITH {{business}}, {{reviews}}, ids AS (
    SELECT gmap_id AS business_id FROM places WHERE gmap_id IS NOT NULL
    UNION SELECT gmap_id FROM reviews WHERE gmap_id IS NOT NULL
)
SELECT business_id,
       CASE WHEN business_id IN (SELECT business_id FROM accepted) THEN 'blocked'
            WHEN business_id NOT IN (SELECT business_id FROM business) THEN 'absent'
            ELSE 'removed' END AS outcome
FROM ids
