-- Review feed profile (DuckDB dialect).
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_reviewers,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS rows_without_user
FROM reviews
