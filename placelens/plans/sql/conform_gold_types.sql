-- The business table cast to its gold types (DuckDB dialect).
WITH {{business}}
SELECT business_id, name, description, address, county, city,
       TRY_CAST(latitude AS DECIMAL(10,7)) AS latitude, TRY_CAST(longitude AS DECIMAL(10,7)) AS longitude,
       TRY_CAST(avg_rating AS DECIMAL(3,2)) AS avg_rating, num_of_reviews, url, is_permanently_closed,
       hours, original_category, new_category
FROM business
