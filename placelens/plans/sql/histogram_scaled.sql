-- Histogram bars scaled to each place's largest bar (DuckDB dialect).
WITH {{business}}, {{reviews}}, buckets AS (
    SELECT business_id, unnest([5, 4, 3, 2, 1]) AS stars FROM business
), counts AS (
    SELECT business_id, rating, count(*) AS n FROM accepted GROUP BY ALL
), h AS (
    SELECT b.business_id, CAST(b.stars AS INTEGER) AS stars, CAST(coalesce(c.n, 0) AS BIGINT) AS review_count
    FROM buckets b LEFT JOIN counts c ON c.business_id = b.business_id AND c.rating = b.stars
)
SELECT business_id, stars, review_count,
       CASE WHEN max(review_count) OVER (PARTITION BY business_id) > 0
            THEN review_count * 100.0 / max(review_count) OVER (PARTITION BY business_id) ELSE 0.0 END AS bar_pct
FROM h
