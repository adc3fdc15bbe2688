-- Deduplicated review rows without scores, as CTEs: review_keyed, review_rows.
review_keyed AS (
    SELECT *,
           md5(gmap_id || '_' || user_id || '_' || CAST("time" AS VARCHAR)) AS review_id,
           regexp_replace(translate(coalesce("text", ''), chr(10) || chr(9) || chr(0) || chr(13), '  '),
                          '^{{ws}}+|{{ws}}+$', '', 'g') AS text_clean
    FROM reviews
    WHERE gmap_id IS NOT NULL AND user_id IS NOT NULL AND "time" IS NOT NULL
), review_rows AS (
    SELECT review_id, gmap_id AS business_id, user_id AS customer_id,
           make_timestamp("time" * 1000) AS "time", "time" AS time_ms, rating, text_clean AS "text",
           resp IS NOT NULL AS has_response,
           (resp."time" - "time") / 3600000.0 AS response_latency_hrs,
           resp."time" - "time" AS latency_ms
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY review_id
            ORDER BY (resp IS NOT NULL) DESC, length(text_clean) DESC,
                     rating DESC NULLS LAST, name DESC NULLS LAST,
                     "text" DESC NULLS LAST, resp DESC NULLS LAST) AS rn
        FROM review_keyed) WHERE rn = 1
)
