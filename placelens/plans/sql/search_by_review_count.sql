-- All places by feed review count, page 1 of 20 (DuckDB dialect).
WITH {{business}}, hits AS (
    SELECT b.*, row_number() OVER (ORDER BY num_of_reviews DESC NULLS LAST, business_id ASC) AS rank
    FROM business b
)
SELECT {{search_columns}} FROM hits WHERE rank BETWEEN 1 AND 20
