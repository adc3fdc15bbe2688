CASE WHEN address IS DISTINCT FROM lag(address) OVER w THEN 'address' END,
        CASE WHEN avg_rating IS DISTINCT FROM lag(avg_rating) OVER w THEN 'avg_rating' END,
        CASE WHEN city IS DISTINCT FROM lag(city) OVER w THEN 'city' END,
        CASE WHEN county IS DISTINCT FROM lag(county) OVER w THEN 'county' END,
        CASE WHEN description IS DISTINCT FROM lag(description) OVER w THEN 'description' END,
        CASE WHEN days IS DISTINCT FROM lag(days) OVER w THEN 'hours' END,
        CASE WHEN is_permanently_closed IS DISTINCT FROM lag(is_permanently_closed) OVER w THEN 'is_permanently_closed' END,
        CASE WHEN latitude IS DISTINCT FROM lag(latitude) OVER w THEN 'latitude' END,
        CASE WHEN longitude IS DISTINCT FROM lag(longitude) OVER w THEN 'longitude' END,
        CASE WHEN name IS DISTINCT FROM lag(name) OVER w THEN 'name' END,
        CASE WHEN new_category IS DISTINCT FROM lag(new_category) OVER w THEN 'new_category' END,
        CASE WHEN num_of_reviews IS DISTINCT FROM lag(num_of_reviews) OVER w THEN 'num_of_reviews' END,
        CASE WHEN original_category IS DISTINCT FROM lag(original_category) OVER w THEN 'original_category' END,
        CASE WHEN url IS DISTINCT FROM lag(url) OVER w THEN 'url' END
