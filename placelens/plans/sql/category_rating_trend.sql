-- Yearly mean star rating and sentiment by category group flag (DuckDB dialect).
WITH {{stats}}, {{flags}}, parts AS (
    SELECT f.group_flag, a.year, {{partials}}, CAST(sum(a.rating) AS BIGINT) AS rs, count(a.rating) AS rn
    FROM acc a JOIN flags f USING (business_id)
    WHERE f.group_flag IS NOT NULL GROUP BY ALL
), measured AS (
    SELECT group_flag, year, rs, rn, {{measures}} FROM parts
)
SELECT group_flag, year, total_reviews,
       CASE WHEN rn > 0 THEN CAST(CAST((200 * rs + rn) // (2 * rn) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(3,2)) END AS avg_rating,
       avg_sentiment
FROM measured
