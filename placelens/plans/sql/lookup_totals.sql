-- Lifetime stats for every place key seen, zero-filled (DuckDB dialect).
WITH {{stats}}, ids AS (
    SELECT gmap_id AS business_id FROM places WHERE gmap_id IS NOT NULL
    UNION SELECT gmap_id FROM reviews WHERE gmap_id IS NOT NULL
)
SELECT i.business_id, coalesce(t.total_reviews, 0) AS total_reviews, coalesce(t.positive_count, 0) AS positive_count,
       coalesce(t.neutral_count, 0) AS neutral_count, coalesce(t.negative_count, 0) AS negative_count,
       t.positive_pct, t.neutral_pct, t.negative_pct, t.avg_sentiment, t.first_review_date, t.last_review_date
FROM ids i LEFT JOIN stats_total t USING (business_id)
