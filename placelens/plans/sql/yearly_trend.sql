-- Yearly trend of the most reviewed place (DuckDB dialect).
WITH {{stats}}
SELECT year, total_reviews, positive_count, neutral_count, negative_count, avg_sentiment
FROM stats_yearly WHERE business_id = (SELECT business_id FROM hot)
