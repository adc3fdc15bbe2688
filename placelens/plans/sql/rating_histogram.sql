-- Five star buckets per place key seen in the feeds, zero-filled (DuckDB dialect).
WITH {{business}}, {{reviews}}, ids AS (
    SELECT gmap_id AS business_id FROM places WHERE gmap_id IS NOT NULL
    UNION SELECT gmap_id FROM reviews WHERE gmap_id IS NOT NULL
), buckets AS (
    SELECT business_id, unnest([5, 4, 3, 2, 1]) AS stars FROM ids
), counts AS (
    SELECT business_id, rating, count(*) AS n FROM accepted GROUP BY ALL
), rated AS (
    SELECT business_id, count(rating) AS total_rated FROM accepted GROUP BY ALL
)
SELECT b.business_id, CAST(b.stars AS INTEGER) AS stars, CAST(coalesce(c.n, 0) AS BIGINT) AS review_count,
       CAST(coalesce(r.total_rated, 0) AS BIGINT) AS total_rated
FROM buckets b LEFT JOIN counts c ON c.business_id = b.business_id AND c.rating = b.stars
LEFT JOIN rated r ON r.business_id = b.business_id
