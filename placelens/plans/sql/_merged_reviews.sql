-- The review feed together with the valid landed review lines: reviews.
landed_reviews AS (
    SELECT json_transform(line, '{"user_id":"VARCHAR","name":"VARCHAR","time":"BIGINT","rating":"INTEGER",
        "text":"VARCHAR","gmap_id":"VARCHAR","resp":{"time":"BIGINT","text":"VARCHAR"}}') AS r
    FROM validity WHERE feed = 'review' AND is_valid
), reviews AS (
    SELECT user_id, name, "time", rating, "text", gmap_id, resp FROM main.reviews
    UNION ALL
    SELECT r.user_id, r.name, r."time", r.rating, r."text", r.gmap_id,
           CASE WHEN json_type(json_extract(CAST(r AS JSON), '$.resp')) = 'OBJECT' THEN r.resp END
    FROM landed_reviews
)
