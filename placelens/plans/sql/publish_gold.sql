-- The gold review table (DuckDB dialect).
WITH {{stats}}
SELECT review_id, business_id, customer_id, "time", rating, "text",
       CAST(CAST(score_e4 AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(5,4)) AS sentiment_score, sentiment_label, has_response,
       CASE WHEN latency_ms IS NOT NULL THEN CAST(CAST(sign(latency_ms) * ((2 * abs(latency_ms) * 100 + 3600000) // 7200000)
            AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS response_latency_hrs,
       date, month, year
FROM acc JOIN (SELECT review_id, latency_ms FROM review_rows) USING (review_id)
