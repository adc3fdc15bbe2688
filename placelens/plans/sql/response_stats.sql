-- Owner replies per business and year (DuckDB dialect).
WITH {{stats}}, parts AS (
    SELECT a.business_id, a.year, CAST(count(*) AS BIGINT) AS total_reviews,
           CAST(count(*) FILTER (WHERE a.has_response) AS BIGINT) AS replies,
           sum(rr.latency_ms) AS ms, count(rr.latency_ms) AS n,
           CAST(count(*) FILTER (WHERE rr.latency_ms < 0) AS BIGINT) AS early_replies
    FROM acc a JOIN (SELECT review_id, latency_ms FROM review_rows) rr USING (review_id)
    GROUP BY ALL
)
SELECT business_id, year, total_reviews, replies,
       CAST(CAST((replies * 20000 + total_reviews) // (2 * total_reviews) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS reply_pct,
       CASE WHEN n > 0 THEN CAST(CAST(sign(ms) * ((2 * abs(ms) * 100 + 3600000 * n) // (7200000 * n)) AS DECIMAL(18,0))
            * 0.01 AS DECIMAL(12,2)) END AS mean_reply_hrs,
       early_replies
FROM parts
