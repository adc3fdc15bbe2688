-- Places whose category text contains 'shop', best rated first, page 1 of 20 (DuckDB dialect).
WITH {{business}}, hits AS (
    SELECT b.*, row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, business_id ASC) AS rank
    FROM business b WHERE contains(lower(original_category), 'shop')
)
SELECT {{search_columns}} FROM hits WHERE rank BETWEEN 1 AND 20
