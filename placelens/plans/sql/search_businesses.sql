-- Food and dining places rated 3 or more, best rated first, page 1 of 20 (DuckDB dialect).
WITH {{business}}, hits AS (
    SELECT b.*, row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, business_id ASC) AS rank
    FROM business b
    WHERE business_id IN (SELECT business_id FROM category WHERE food_dining) AND avg_rating >= 3
)
SELECT {{search_columns}} FROM hits WHERE rank BETWEEN 1 AND 20
