-- Typed values of all valid place lines: landed_places.
landed_places AS (
    SELECT line_id, landed_at, json_transform(line, '{"gmap_id":"VARCHAR","name":"VARCHAR","description":"VARCHAR",
        "address":"VARCHAR","city":"VARCHAR","latitude":"DOUBLE","longitude":"DOUBLE","category":["VARCHAR"],
        "avg_rating":"DOUBLE","num_of_reviews":"INTEGER","price":"VARCHAR","hours":[["VARCHAR"]],
        "MISC":"MAP(VARCHAR, VARCHAR[])","state":"VARCHAR","url":"VARCHAR"}') AS p
    FROM validity WHERE feed = 'place' AND is_valid
)
