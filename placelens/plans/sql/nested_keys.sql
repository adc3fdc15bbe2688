-- Keys inside review photo objects and place attribute sections (DuckDB dialect).
WITH objs AS (
    SELECT line_id, feed, line FROM feed_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), pics AS (
    SELECT DISTINCT line_id, 'pics' AS field, unnest(json_keys(p)) AS key FROM (
        SELECT line_id, unnest(json_extract(line, '$.pics[*]')) AS p FROM objs
        WHERE feed = 'review' AND json_type(line, '$.pics') = 'ARRAY')
    WHERE json_type(p) = 'OBJECT'
), misc AS (
    SELECT DISTINCT line_id, 'MISC' AS field, unnest(json_keys(line, '$.MISC')) AS key FROM objs
    WHERE feed = 'place' AND json_type(line, '$.MISC') = 'OBJECT'
)
SELECT field, key, CAST(count(*) AS BIGINT) AS lines FROM (SELECT * FROM pics UNION ALL SELECT * FROM misc)
GROUP BY field, key
