-- What there is to erase of the five reviewers with the most reviews (DuckDB dialect).
WITH {{business}}, {{review_rows}}, {{scored}}, {{routing}}, listed AS (
    SELECT user_id AS customer_id, count(*) AS raw_rows FROM reviews WHERE user_id <> '' GROUP BY ALL ORDER BY raw_rows DESC, customer_id LIMIT 5
)
SELECT customer_id, 'erased' AS outcome, raw_rows,
       (SELECT count(*) FROM feed_lines WHERE contains(line, '"' || customer_id || '"')) AS landed_lines,
       (SELECT count(*) FROM accepted a WHERE a.customer_id = l.customer_id) AS gold_reviews,
       (SELECT count(DISTINCT business_id) FROM accepted a WHERE a.customer_id = l.customer_id) AS businesses
FROM listed l
