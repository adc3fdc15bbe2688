total_reviews, positive_count, neutral_count, negative_count,
CAST(CAST((positive_count * 20000 + total_reviews) // (2 * total_reviews) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS positive_pct,
CAST(CAST((neutral_count * 20000 + total_reviews) // (2 * total_reviews) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS neutral_pct,
CAST(CAST((negative_count * 20000 + total_reviews) // (2 * total_reviews) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS negative_pct,
CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(5,4)) END AS avg_sentiment
