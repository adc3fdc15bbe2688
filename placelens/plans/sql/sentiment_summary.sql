-- One-row summary of the scored silver reviews (DuckDB dialect).
WITH {{review_rows}}, {{scored}}, c AS (
    SELECT CAST(count(*) AS BIGINT) AS total,
           CAST(count(*) FILTER (WHERE sentiment_label = 'positive') AS BIGINT) AS positive_count,
           CAST(count(*) FILTER (WHERE sentiment_label = 'neutral') AS BIGINT) AS neutral_count,
           CAST(count(*) FILTER (WHERE sentiment_label = 'negative') AS BIGINT) AS negative_count,
           count(*) FILTER (WHERE "text" <> '') AS with_text
    FROM silver_review
)
SELECT total, positive_count, neutral_count, negative_count,
       CASE WHEN total > 0 THEN CAST(CAST((positive_count * 20000 + total) // (2 * total) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) ELSE 0 END AS positive_pct,
       CASE WHEN total > 0 THEN CAST(CAST((neutral_count * 20000 + total) // (2 * total) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) ELSE 0 END AS neutral_pct,
       CASE WHEN total > 0 THEN CAST(CAST((negative_count * 20000 + total) // (2 * total) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) ELSE 0 END AS negative_pct,
       CASE WHEN with_text > 0 THEN 'lexicon' ELSE 'rating' END AS method
FROM c
