-- Business and review rows that break gold rules (DuckDB dialect).
WITH {{business}}, {{reviews}}, b AS (
    SELECT 'business' AS table_name, business_id AS row_key, list_sort(list_filter([
        CASE WHEN length(city) > 100 THEN 'city_length' END,
        CASE WHEN latitude IS NOT NULL AND TRY_CAST(latitude AS DECIMAL(10,7)) IS NULL THEN 'latitude_size' END,
        CASE WHEN longitude IS NOT NULL AND TRY_CAST(longitude AS DECIMAL(10,7)) IS NULL THEN 'longitude_size' END,
        CASE WHEN avg_rating IS NOT NULL AND TRY_CAST(avg_rating AS DECIMAL(3,2)) IS NULL THEN 'avg_rating_size' END],
        lambda x: x IS NOT NULL)) AS rules
    FROM business
), r AS (
    SELECT 'review' AS table_name, review_id AS row_key, list_sort(list_filter([
        CASE WHEN rating IS NOT NULL AND (rating < 1 OR rating > 5) THEN 'rating_range' END,
        CASE WHEN response_latency_hrs IS NOT NULL AND TRY_CAST(response_latency_hrs AS DECIMAL(10,2)) IS NULL
             THEN 'latency_size' END],
        lambda x: x IS NOT NULL)) AS rules
    FROM review_rows
)
SELECT * FROM b WHERE len(rules) > 0 UNION ALL SELECT * FROM r WHERE len(rules) > 0
