-- Top 10 places by mean sentiment per month and over all time (DuckDB dialect).
WITH {{stats}}
SELECT 'month' AS board, year, month, CAST(rank AS INTEGER) AS rank, business_id, avg_sentiment, total_reviews FROM (
    SELECT *, row_number() OVER (PARTITION BY year, month
                                 ORDER BY avg_sentiment DESC, total_reviews DESC, business_id) AS rank
    FROM stats_monthly WHERE avg_sentiment IS NOT NULL AND total_reviews >= 1)
WHERE rank <= 10
UNION ALL
SELECT 'all', CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(rank AS INTEGER), business_id, avg_sentiment,
       total_reviews FROM (
    SELECT *, row_number() OVER (ORDER BY avg_sentiment DESC, total_reviews DESC, business_id) AS rank
    FROM stats_total WHERE avg_sentiment IS NOT NULL AND total_reviews >= 1)
WHERE rank <= 10
