-- Reviewer activity per year over gold reviews (DuckDB dialect).
WITH {{stats}}
SELECT customer_id, year, CAST(count(*) AS BIGINT) AS reviews, CAST(count(DISTINCT business_id) AS BIGINT) AS businesses,
       min(date) AS first_review_date, max(date) AS last_review_date,
       CASE WHEN count(rating) > 0 THEN CAST(CAST((sum(rating) * 200 + count(rating)) // (2 * count(rating)) AS DECIMAL(18,0))
            * 0.01 AS DECIMAL(5,2)) END AS mean_rating
FROM acc GROUP BY customer_id, year
