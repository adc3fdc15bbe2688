WITH {{business}}, {{reviews}}
SELECT 'business' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM business
UNION ALL SELECT 'category', count(*) FROM category
UNION ALL SELECT 'customer', count(DISTINCT user_id) FROM reviews
    WHERE gmap_id IS NOT NULL AND user_id IS NOT NULL AND "time" IS NOT NULL
UNION ALL SELECT 'review', count(*) FROM accepted
UNION ALL SELECT 'stats_monthly', count(*) FROM (SELECT DISTINCT business_id, year("time"), month("time") FROM accepted)
UNION ALL SELECT 'stats_yearly', count(*) FROM (SELECT DISTINCT business_id, year("time") FROM accepted)
UNION ALL SELECT 'stats_total', count(DISTINCT business_id) FROM accepted
