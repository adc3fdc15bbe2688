-- The place feed after a key's latest valid line replaced its rows: places.
{{landed_places}}, latest AS (
    SELECT * FROM (
        SELECT p.gmap_id AS gmap_id, p.name AS name, p.description AS description, p.address AS address,
               p.city AS city, p.latitude AS latitude, p.longitude AS longitude, p.category AS category,
               p.avg_rating AS avg_rating, p.num_of_reviews AS num_of_reviews, p.price AS price, p.hours AS hours,
               p.MISC AS misc, p.state AS state, p.url AS url,
               row_number() OVER (PARTITION BY p.gmap_id ORDER BY landed_at DESC, line_id DESC) AS rn
        FROM landed_places WHERE p.gmap_id IS NOT NULL) WHERE rn = 1
), places AS (
    SELECT gmap_id, name, description, address, city, latitude, longitude, category, avg_rating,
           num_of_reviews, price, hours, misc, state, url
    FROM main.places WHERE gmap_id IS NULL OR gmap_id NOT IN (SELECT gmap_id FROM latest)
    UNION ALL
    SELECT gmap_id, name, description, address, city, latitude, longitude, category, avg_rating,
           num_of_reviews, price, hours, misc, state, url FROM latest
)
