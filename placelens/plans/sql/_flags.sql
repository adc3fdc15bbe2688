flags AS (
    SELECT business_id, unnest([
        CASE WHEN food_dining THEN 'food_dining' END, CASE WHEN health_medical THEN 'health_medical' END,
        CASE WHEN automotive_transport THEN 'automotive_transport' END,
        CASE WHEN retail_shopping THEN 'retail_shopping' END, CASE WHEN beauty_wellness THEN 'beauty_wellness' END,
        CASE WHEN home_services_construction THEN 'home_services_construction' END,
        CASE WHEN education_community THEN 'education_community' END,
        CASE WHEN entertainment_travel THEN 'entertainment_travel' END,
        CASE WHEN industry_manufacturing THEN 'industry_manufacturing' END,
        CASE WHEN financial_legal_services THEN 'financial_legal_services' END]) AS group_flag
    FROM category
)
