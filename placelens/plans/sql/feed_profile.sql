-- Missing, empty and distinct values of each declared field (DuckDB dialect).
WITH {{validity}}, {{landed_places}}, latest AS (
    SELECT line_id FROM feed_lines JOIN (SELECT file_name, max(landed_at) AS landed_at FROM feed_lines GROUP BY ALL) USING (file_name, landed_at)
), landed_reviews AS (
    SELECT line_id, json_transform(line, '{"user_id":"VARCHAR","name":"VARCHAR","time":"BIGINT","rating":"INTEGER","text":"VARCHAR",
        "gmap_id":"VARCHAR","resp":{"time":"BIGINT","text":"VARCHAR"}}') AS r
    FROM validity WHERE feed = 'review' AND is_valid
), entries AS (
    SELECT 'review' AS feed, unnest([
        {'field': 'user_id', 'is_text': true, 'value': r."user_id"},
        {'field': 'name', 'is_text': true, 'value': r."name"},
        {'field': 'time', 'is_text': false, 'value': CAST(to_json(r."time") AS VARCHAR)},
        {'field': 'rating', 'is_text': false, 'value': CAST(to_json(r."rating") AS VARCHAR)},
        {'field': 'text', 'is_text': true, 'value': r."text"},
        {'field': 'gmap_id', 'is_text': true, 'value': r."gmap_id"},
        {'field': 'resp', 'is_text': false, 'value': CASE WHEN r.resp IS NOT NULL AND r.resp."time" IS NULL AND r.resp."text" IS NULL THEN '{}' ELSE CAST(to_json(r.resp) AS VARCHAR) END}]) AS e
    FROM landed_reviews WHERE line_id IN (FROM latest)
    UNION ALL
    SELECT 'place', unnest([
        {'field': 'gmap_id', 'is_text': true, 'value': p."gmap_id"},
        {'field': 'name', 'is_text': true, 'value': p."name"},
        {'field': 'description', 'is_text': true, 'value': p."description"},
        {'field': 'address', 'is_text': true, 'value': p."address"},
        {'field': 'city', 'is_text': true, 'value': p."city"},
        {'field': 'latitude', 'is_text': false, 'value': CAST(to_json(p."latitude") AS VARCHAR)},
        {'field': 'longitude', 'is_text': false, 'value': CAST(to_json(p."longitude") AS VARCHAR)},
        {'field': 'category', 'is_text': false, 'value': CAST(to_json(p."category") AS VARCHAR)},
        {'field': 'avg_rating', 'is_text': false, 'value': CAST(to_json(p."avg_rating") AS VARCHAR)},
        {'field': 'num_of_reviews', 'is_text': false, 'value': CAST(to_json(p."num_of_reviews") AS VARCHAR)},
        {'field': 'price', 'is_text': true, 'value': p."price"},
        {'field': 'hours', 'is_text': false, 'value': CAST(to_json(p."hours") AS VARCHAR)},
        {'field': 'state', 'is_text': true, 'value': p."state"},
        {'field': 'url', 'is_text': true, 'value': p."url"},
        {'field': 'MISC', 'is_text': false, 'value': CAST(to_json(list_sort(list_filter(map_entries(p.MISC), lambda x: x.value IS NOT NULL))) AS VARCHAR)}])
    FROM landed_places WHERE line_id IN (FROM latest)
), states AS (
    SELECT feed, e.field AS field, e.value AS "value",
           CASE WHEN e.is_text THEN regexp_replace(e.value, '^{{ws}}+|{{ws}}+$', '', 'g') = '' ELSE e.value IN ('[]', '{}') END AS is_empty
    FROM entries
)
SELECT feed, field, count(*) AS valid_lines, count(*) FILTER (WHERE "value" IS NULL) AS missing, count(*) FILTER (WHERE is_empty) AS empty,
       count(DISTINCT "value") FILTER (WHERE NOT is_empty) AS distinct_values
FROM states GROUP BY feed, field
