-- Reviews and mean sentiment per price level and county (DuckDB dialect).
WITH {{stats}}, priced AS (
    SELECT gmap_id AS business_id, regexp_replace(price, '^{{ws}}+|{{ws}}+$', '', 'g') AS price FROM survivor
), parts AS (
    SELECT CASE WHEN regexp_full_match(p.price, '[$]{1,4}') THEN p.price END AS price_level, b.county, {{partials}}
    FROM acc a JOIN business b USING (business_id) JOIN priced p USING (business_id) GROUP BY ALL
), measured AS (
    SELECT price_level, county, {{measures}} FROM parts
)
SELECT price_level, county, total_reviews, avg_sentiment FROM measured
