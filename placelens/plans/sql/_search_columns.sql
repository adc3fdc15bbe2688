CAST(rank AS BIGINT) AS rank, business_id, name, address, county, city, avg_rating,
coalesce(num_of_reviews, 0) AS num_of_reviews, original_category
