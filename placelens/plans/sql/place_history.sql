-- Versions of every place over all landings (DuckDB dialect).  Each state is
-- built as a business of its own, keyed by place and landing.
WITH {{validity}}, {{landed_places}}, places AS (
    SELECT {'id': gmap_id, 'landed_at': CAST(NULL AS TIMESTAMP)} AS gmap_id, name, description, address, city, latitude, longitude,
           category, avg_rating, num_of_reviews, price, hours, misc, state, url FROM main.places WHERE gmap_id IS NOT NULL
    UNION ALL
    SELECT {'id': p.gmap_id, 'landed_at': landed_at AT TIME ZONE 'UTC'}, p.name, p.description, p.address, p.city, p.latitude, p.longitude,
           p.category, p.avg_rating, p.num_of_reviews, p.price, p.hours, p.MISC, p.state, p.url FROM landed_places WHERE p.gmap_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p.gmap_id, landed_at ORDER BY line_id DESC) = 1
), {{business}}, states AS (
    SELECT business_id.id AS id, business_id.landed_at AS landed_at, b.* EXCLUDE (business_id),
           list_sort(list_transform(json_keys(hours), lambda k: k || '=' || json_extract_string(hours, '$."' || k || '"'))) AS days FROM business b
), differing AS (
    SELECT *, row_number() OVER w AS n, list_filter([{{place_changes}}], lambda c: c IS NOT NULL) AS changed
    FROM states WINDOW w AS (PARTITION BY id ORDER BY landed_at NULLS FIRST)
), versions AS (
    SELECT * FROM differing WHERE n = 1 OR len(changed) > 0
)
SELECT id AS business_id, CAST(row_number() OVER w AS INTEGER) AS version, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to,
       CASE WHEN n = 1 THEN [] ELSE changed END AS changed, name, description, address, county, city, latitude, longitude, avg_rating,
       num_of_reviews, url, is_permanently_closed, hours, original_category, new_category
FROM versions WINDOW w AS (PARTITION BY id ORDER BY landed_at NULLS FIRST)
