-- Nested detail rows for every known place key (DuckDB dialect).
WITH {{stats}}, ids AS (
    SELECT gmap_id AS business_id FROM places WHERE gmap_id IS NOT NULL
    UNION SELECT gmap_id FROM reviews WHERE gmap_id IS NOT NULL
), m AS (
    SELECT business_id, list({'year': year, 'month': month, 'total_reviews': total_reviews,
                              'avg_sentiment': avg_sentiment} ORDER BY year, month) AS monthly
    FROM stats_monthly GROUP BY business_id
), r AS (
    SELECT business_id, list({'review_id': review_id, 'time': "time", 'rating': rating, 'text': "text"}
                             ORDER BY "time" DESC, review_id) AS recent
    FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY "time" DESC, review_id) AS rn FROM accepted)
    WHERE rn <= 2 GROUP BY business_id
)
SELECT b.business_id, b.name, b.avg_rating, coalesce(t.total_reviews, 0) AS total_reviews,
       coalesce(m.monthly, []) AS monthly, coalesce(r.recent, []) AS recent
FROM business b LEFT JOIN stats_total t USING (business_id) LEFT JOIN m USING (business_id)
LEFT JOIN r USING (business_id)
WHERE b.business_id IN (SELECT business_id FROM ids)
