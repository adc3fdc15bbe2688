-- Monthly trend of the most reviewed place (DuckDB dialect).
WITH {{stats}}
SELECT year, month, total_reviews, positive_count, neutral_count, negative_count, avg_sentiment
FROM stats_monthly WHERE business_id = (SELECT business_id FROM hot)
