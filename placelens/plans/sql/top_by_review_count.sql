-- Top 10 places by review count per year and over all time (DuckDB dialect).
WITH {{business}}, {{reviews}}, yearly AS (
    SELECT business_id, CAST(year("time") AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS total_reviews
    FROM accepted GROUP BY ALL
), total AS (
    SELECT business_id, CAST(count(*) AS BIGINT) AS total_reviews FROM accepted GROUP BY ALL
)
SELECT 'year' AS board, year, CAST(rank AS INTEGER) AS rank, business_id, total_reviews FROM (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_reviews DESC, business_id) AS rank FROM yearly)
WHERE rank <= 10
UNION ALL
SELECT 'all', CAST(NULL AS INTEGER), CAST(rank AS INTEGER), business_id, total_reviews FROM (
    SELECT *, row_number() OVER (ORDER BY total_reviews DESC, business_id) AS rank FROM total)
WHERE rank <= 10
