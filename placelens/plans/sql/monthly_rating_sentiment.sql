-- Monthly sentiment per business from star ratings only (DuckDB dialect).
-- Reviews need place, reviewer and time; one row survives per review id.
WITH keyed AS (
    SELECT *,
           md5(gmap_id || '_' || user_id || '_' || CAST("time" AS VARCHAR)) AS review_id,
           regexp_replace(translate(coalesce("text", ''), chr(10) || chr(9) || chr(0) || chr(13), '  '),
                          '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
                          '', 'g') AS text_clean
    FROM reviews
    WHERE gmap_id IS NOT NULL AND user_id IS NOT NULL AND "time" IS NOT NULL
), survivors AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY review_id
            ORDER BY (resp IS NOT NULL) DESC, length(text_clean) DESC,
                     rating DESC NULLS LAST, name DESC NULLS LAST,
                     "text" DESC NULLS LAST, resp DESC NULLS LAST) AS rn
        FROM keyed) WHERE rn = 1
), scored AS (
    SELECT gmap_id AS business_id,
           CAST(year(epoch_ms("time")) AS INTEGER) AS year,
           CAST(month(epoch_ms("time")) AS INTEGER) AS month,
           CAST((rating - 1) * 2500 AS BIGINT) AS score_e4,
           CASE WHEN (rating - 1) / 4.0 > 0.6 THEN 'positive'
                WHEN (rating - 1) / 4.0 < 0.4 THEN 'negative'
                ELSE 'neutral' END AS label
    FROM survivors
), agg AS (
    SELECT business_id, year, month,
           CAST(count(*) AS BIGINT) AS total_reviews,
           CAST(count(*) FILTER (WHERE label = 'positive') AS BIGINT) AS positive_count,
           CAST(count(*) FILTER (WHERE label = 'neutral') AS BIGINT) AS neutral_count,
           CAST(count(*) FILTER (WHERE label = 'negative') AS BIGINT) AS negative_count,
           CAST(sum(score_e4) AS BIGINT) AS s,
           CAST(count(score_e4) AS BIGINT) AS n
    FROM scored GROUP BY ALL
)
SELECT business_id, year, month, total_reviews, positive_count, neutral_count, negative_count,
       CAST(CAST((positive_count * 20000 + total_reviews) // (2 * total_reviews) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS positive_pct,
       CAST(CAST((neutral_count * 20000 + total_reviews) // (2 * total_reviews) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS neutral_pct,
       CAST(CAST((negative_count * 20000 + total_reviews) // (2 * total_reviews) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS negative_pct,
       CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(5,4)) END AS avg_sentiment
FROM agg
