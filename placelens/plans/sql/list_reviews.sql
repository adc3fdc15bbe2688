-- First page of the most reviewed place's gold reviews, newest first (DuckDB dialect).
WITH {{stats}}, rows AS (
    SELECT *, row_number() OVER (ORDER BY "time" DESC, review_id ASC) AS rank, count(*) OVER () AS total_count
    FROM accepted WHERE business_id = (SELECT business_id FROM hot)
)
SELECT CAST(rank AS BIGINT) AS rank, review_id, customer_id, "time", rating, "text", sentiment_label,
       has_response, CAST(total_count AS BIGINT) AS total_count
FROM rows WHERE rank <= 20
