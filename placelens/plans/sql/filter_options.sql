-- Every filter choice as (facet, value) (DuckDB dialect).
WITH {{business}}
SELECT 'field' AS facet, unnest(['food_dining', 'health_medical', 'automotive_transport', 'retail_shopping',
        'beauty_wellness', 'home_services_construction', 'education_community', 'entertainment_travel',
        'industry_manufacturing', 'financial_legal_services']) AS value
UNION ALL SELECT DISTINCT 'county', county FROM business WHERE county IS NOT NULL
UNION ALL SELECT DISTINCT 'city', city FROM business WHERE city IS NOT NULL
UNION ALL SELECT 'rating', unnest(['1', '2', '3', '4', '5'])
