-- Yearly chart series of the most reviewed place (DuckDB dialect).
WITH {{stats}}, y AS (SELECT * FROM stats_yearly WHERE business_id = (SELECT business_id FROM hot))
SELECT CAST(year AS VARCHAR) AS label, CAST(row_number() OVER (ORDER BY year) AS INTEGER) AS position,
       total_reviews, positive_count, neutral_count, negative_count,
       coalesce(avg_sentiment, CAST(0 AS DECIMAL(5,4))) AS avg_sentiment,
       (SELECT list(year ORDER BY year) FROM y) AS available_years
FROM y
