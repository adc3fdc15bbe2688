-- Places per derived city with rank and flags (DuckDB dialect).
WITH {{city}}, counts AS (
    SELECT city, CAST(count(*) AS BIGINT) AS places FROM city_rows WHERE city IS NOT NULL GROUP BY city
)
SELECT city, places,
       CAST(row_number() OVER (ORDER BY places DESC, city ASC) AS BIGINT) AS rank,
       row_number() OVER (ORDER BY places DESC, city ASC) <= 5 AS is_top,
       places < 3 AS is_rare,
       CAST(count(*) OVER () AS BIGINT) AS cities
FROM counts
