-- The words that most set good and bad reviews apart, per category group (DuckDB dialect).
WITH {{business}}, {{review_rows}}, {{scored}}, {{routing}}, {{flags}}, grouped AS (
    SELECT f.group_flag, a.rating >= 4 AS good, a."text" FROM accepted a JOIN flags f USING (business_id)
    WHERE f.group_flag IS NOT NULL AND a.rating IN (1, 2, 4, 5) AND a."text" <> ''
), totals AS (
    SELECT group_flag, count(*) FILTER (WHERE good) AS all_good, count(*) FILTER (WHERE NOT good) AS all_bad FROM grouped GROUP BY ALL
), counted AS (
    SELECT group_flag, word, count(*) FILTER (WHERE good) AS good, count(*) FILTER (WHERE NOT good) AS bad
    FROM (SELECT group_flag, good, unnest(list_distinct(list_transform(regexp_extract_all("text", '\p{L}+'), lambda w: lower(w)))) AS word FROM grouped)
    GROUP BY ALL
), gaps AS (
    SELECT *, CAST((2000000 * abs(CAST(good AS HUGEINT) * all_bad - CAST(bad AS HUGEINT) * all_good) + all_good * all_bad)
                   // (2 * all_good * all_bad) AS BIGINT) AS millionths,
           CASE WHEN good * all_bad > bad * all_good THEN 'praise' ELSE 'complaint' END AS side
    FROM counted JOIN totals USING (group_flag) WHERE all_good > 0 AND all_bad > 0
)
SELECT group_flag, side, CAST(row_number() OVER (PARTITION BY group_flag, side ORDER BY millionths DESC, word) AS INTEGER) AS rank, word,
       good AS good_reviews, bad AS bad_reviews, CAST(CAST(millionths AS DECIMAL(18,6)) / 1000000 AS DECIMAL(7,6)) AS gap
FROM gaps WHERE millionths > 0 QUALIFY rank <= 20
