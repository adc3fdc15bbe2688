-- All three rollup grains labelled by grain (DuckDB dialect).
WITH {{stats}}
SELECT 'month' AS grain, business_id, year, month, total_reviews, positive_count, neutral_count, negative_count,
       positive_pct, neutral_pct, negative_pct, avg_sentiment FROM stats_monthly
UNION ALL
SELECT 'year', business_id, year, CAST(NULL AS INTEGER), total_reviews, positive_count, neutral_count,
       negative_count, positive_pct, neutral_pct, negative_pct, avg_sentiment FROM stats_yearly
UNION ALL
SELECT 'total', business_id, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), total_reviews, positive_count,
       neutral_count, negative_count, positive_pct, neutral_pct, negative_pct, avg_sentiment FROM stats_total
