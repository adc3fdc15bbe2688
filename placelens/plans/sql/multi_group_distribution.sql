-- Places in two or more groups by number of groups (DuckDB dialect).
WITH {{groups}}, counts AS (
    SELECT CAST(len(groups) AS INTEGER) AS group_count, CAST(count(*) AS BIGINT) AS places
    FROM groups WHERE len(groups) >= 2 GROUP BY 1
)
SELECT group_count, places,
       CAST(CAST((places * 20000 + sum(places) OVER ()) // (2 * sum(places) OVER ()) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS pct
FROM counts
