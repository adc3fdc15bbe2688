-- Occurrences of each stripped category, ranked (DuckDB dialect).
WITH c AS (
    SELECT regexp_replace(unnest(category), '^{{ws}}+|{{ws}}+$', '', 'g') AS category FROM places
), counts AS (
    SELECT category, CAST(count(*) AS BIGINT) AS occurrences FROM c
    WHERE category IS NOT NULL AND category <> '' GROUP BY category
)
SELECT category, occurrences,
       CAST(row_number() OVER (ORDER BY occurrences DESC, category ASC) AS BIGINT) AS rank,
       CAST(sum(occurrences) OVER () AS BIGINT) AS total_occurrences
FROM counts
