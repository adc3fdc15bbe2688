-- Reviews landed after their month had closed, by review month (DuckDB dialect).
WITH {{validity}}, r AS (
    SELECT line_id, landed_at,
           json_extract_string(line, '$.gmap_id') AS gmap_id,
           json_extract_string(line, '$.user_id') AS user_id,
           CAST(json_extract_string(line, '$.time') AS BIGINT) AS t
    FROM validity WHERE feed = 'review' AND is_valid
), keyed AS (
    SELECT *, md5(gmap_id || '_' || user_id || '_' || CAST(t AS VARCHAR)) AS review_id FROM r
    WHERE gmap_id IS NOT NULL AND user_id IS NOT NULL AND t IS NOT NULL
), first_landing AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY landed_at, line_id) AS rn FROM keyed)
    WHERE rn = 1
), late AS (
    SELECT *, make_timestamp(t * 1000) AS ts FROM first_landing
    WHERE date_trunc('month', make_timestamp(t * 1000)) < date_trunc('month', landed_at AT TIME ZONE 'UTC')
)
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS late_reviews, CAST(count(DISTINCT gmap_id) AS BIGINT) AS businesses,
       CAST(max(floor((epoch_us(landed_at) - t * 1000) / 86400000000.0)) AS BIGINT) AS max_delay_days
FROM late GROUP BY 1, 2
