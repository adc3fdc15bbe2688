-- Orphans of every foreign key between the tables (DuckDB dialect).
WITH {{stats}}, refs AS (
    SELECT 'category' AS child_table, 'business_id' AS child_column, 'business' AS parent_table, business_id AS key FROM category
    UNION ALL SELECT 'review', 'business_id', 'business', business_id FROM silver_review
    UNION ALL SELECT 'review', 'customer_id', 'customer', customer_id FROM silver_review
    UNION ALL SELECT 'stats_monthly', 'business_id', 'business', business_id FROM (SELECT DISTINCT business_id, year, month FROM acc)
    UNION ALL SELECT 'stats_yearly', 'business_id', 'business', business_id FROM (SELECT DISTINCT business_id, year FROM acc)
    UNION ALL SELECT 'stats_total', 'business_id', 'business', business_id FROM (SELECT DISTINCT business_id FROM acc)
), parents AS (
    SELECT 'business' AS parent_table, business_id AS key, true AS known FROM business
    UNION SELECT 'customer', user_id, true FROM reviews WHERE user_id IS NOT NULL
)
SELECT child_table, child_column, parent_table, count(*) AS child_rows,
       count(*) FILTER (WHERE r.key IS NOT NULL AND p.known IS NULL) AS orphan_rows,
       count(DISTINCT r.key) FILTER (WHERE p.known IS NULL) AS orphan_keys
FROM refs r LEFT JOIN parents p USING (parent_table, key)
GROUP BY ALL
