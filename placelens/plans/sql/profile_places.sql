-- Place feed profile (DuckDB dialect).
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST((SELECT count(DISTINCT c) FROM (SELECT unnest(category) AS c FROM places)) AS BIGINT) AS distinct_categories,
       CAST(count(DISTINCT price) + max(CASE WHEN price IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_prices,
       CAST(count(*) FILTER (WHERE contains(lower(state), 'permanently closed')) AS BIGINT) AS closed_rows
FROM places
