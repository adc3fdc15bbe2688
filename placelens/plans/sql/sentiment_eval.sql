-- Labelled sentences through the lexicon scorer: counts per label pair (DuckDB dialect).
WITH review_rows AS (
    SELECT CAST(case_id AS VARCHAR) AS review_id, CAST(NULL AS VARCHAR) AS business_id,
           CAST(NULL AS VARCHAR) AS customer_id, CAST(NULL AS TIMESTAMP) AS "time", CAST(NULL AS INTEGER) AS rating,
           regexp_replace(translate(coalesce("text", ''), chr(10) || chr(9) || chr(0) || chr(13), '  '),
                          '^{{ws}}+|{{ws}}+$', '', 'g') AS "text",
           false AS has_response, CAST(NULL AS DOUBLE) AS response_latency_hrs, expected_label
    FROM sentiment_cases
), {{scored}}
SELECT r.expected_label,
       CASE WHEN l.text_score > 0.6 THEN 'positive' WHEN l.text_score < 0.4 THEN 'negative' ELSE 'neutral' END AS predicted_label,
       CAST(count(*) AS BIGINT) AS cases,
       r.expected_label = (CASE WHEN l.text_score > 0.6 THEN 'positive' WHEN l.text_score < 0.4 THEN 'negative'
                                ELSE 'neutral' END) AS passed
FROM review_rows r JOIN lex_scores l USING (review_id)
GROUP BY ALL
