-- Full records with flags for every place key seen in the feeds (DuckDB dialect).
WITH {{business}}, ids AS (
    SELECT gmap_id AS business_id FROM places WHERE gmap_id IS NOT NULL
    UNION SELECT gmap_id FROM reviews WHERE gmap_id IS NOT NULL
)
SELECT b.*, c.food_dining, c.health_medical, c.automotive_transport, c.retail_shopping, c.beauty_wellness,
       c.home_services_construction, c.education_community, c.entertainment_travel,
       c.industry_manufacturing, c.financial_legal_services
FROM business b LEFT JOIN category c USING (business_id)
WHERE b.business_id IN (SELECT business_id FROM ids)
