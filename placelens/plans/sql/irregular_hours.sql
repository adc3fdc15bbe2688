-- Place lines whose hours hold a non-list item (DuckDB dialect).
WITH objs AS (
    SELECT line FROM feed_lines
    WHERE feed = 'place' AND json_valid(line) AND json_type(line) = 'OBJECT'
)
SELECT CAST(count(*) AS BIGINT) AS place_lines,
       CAST(count(*) FILTER (WHERE json_type(line, '$.hours') = 'ARRAY' AND
            list_bool_or(list_transform(json_extract(line, '$.hours[*]'),
                                        lambda e: json_type(e) <> 'ARRAY'))) AS BIGINT) AS irregular_lines
FROM objs
