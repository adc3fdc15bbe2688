-- Businesses whose reviews match three queries best, by BM25 (DuckDB dialect).
WITH {{business}}, {{review_rows}}, {{scored}}, {{routing}}, counts AS (
    SELECT business_id, word, count(*) AS f
    FROM (SELECT business_id, lower(unnest(regexp_extract_all("text", '[\p{L}\p{N}]+'))) AS word FROM accepted) GROUP BY ALL
), sizes AS (
    SELECT business_id, sum(f) AS l FROM counts GROUP BY ALL
), overall AS (
    SELECT count(*) AS n_all, avg(l) AS a FROM sizes
), asked AS (
    SELECT unnest(['friendly staff', 'great coffee', 'long wait']) AS query, unnest([['friendly', 'staff'], ['great', 'coffee'], ['long', 'wait']]) AS words
), terms AS (
    SELECT query, word, (SELECT count(*) FROM counts c WHERE c.word = t.word) AS n FROM (SELECT query, unnest(words) AS word FROM asked) t
), found AS (
    SELECT query, business_id, sum(ln(1 + (n_all - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / a))) AS score
    FROM terms JOIN counts USING (word) JOIN sizes USING (business_id), overall GROUP BY ALL
)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY round(score, 9) DESC, business_id) AS INTEGER) AS rank, business_id, score
FROM found QUALIFY rank <= 20
