-- The two newest gold reviews of every place (DuckDB dialect).
WITH {{business}}, {{reviews}}
SELECT business_id, CAST(rank AS INTEGER) AS rank, review_id, "time", rating, "text" FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY "time" DESC, review_id ASC) AS rank
    FROM accepted)
WHERE rank <= 2
