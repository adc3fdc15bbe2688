-- One row per reviewer with the name of the latest review (DuckDB dialect).
SELECT customer_id, name FROM (
    SELECT user_id AS customer_id, name,
           row_number() OVER (PARTITION BY user_id ORDER BY "time" DESC, name DESC NULLS LAST) AS rn
    FROM reviews
    WHERE gmap_id IS NOT NULL AND user_id IS NOT NULL AND "time" IS NOT NULL)
WHERE rn = 1
