-- Silver business and category tables as CTEs: keyed_places, pairs,
-- entries, place_groups, business, category.
keyed_places AS (
    SELECT * FROM places WHERE gmap_id IS NOT NULL
), survivor AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY gmap_id
            ORDER BY num_of_reviews DESC NULLS LAST, name DESC NULLS LAST, description DESC NULLS LAST,
                     address DESC NULLS LAST, city DESC NULLS LAST, latitude DESC NULLS LAST,
                     longitude DESC NULLS LAST, category DESC NULLS LAST, avg_rating DESC NULLS LAST,
                     price DESC NULLS LAST, hours DESC NULLS LAST, map_entries(misc) DESC NULLS LAST,
                     state DESC NULLS LAST, url DESC NULLS LAST) AS rn
        FROM keyed_places) WHERE rn = 1
), pairs AS (
    SELECT DISTINCT original_category, assigned_group FROM category_map
    WHERE original_category IS NOT NULL AND assigned_group IS NOT NULL
      AND regexp_replace(original_category, '^{{ws}}+|{{ws}}+$', '', 'g') <> ''
      AND regexp_replace(assigned_group, '^{{ws}}+|{{ws}}+$', '', 'g') <> ''
), entries AS (
    SELECT gmap_id AS business_id, unnest(coalesce(category, ['Uncategorized'])) AS entry FROM keyed_places
), place_groups AS (
    SELECT e.business_id,
           coalesce(string_agg(DISTINCT p.assigned_group, ', ' ORDER BY p.assigned_group), '') AS new_category,
           coalesce(bool_or(p.assigned_group = 'Food and Dining'), false) AS food_dining,
           coalesce(bool_or(p.assigned_group = 'Health and Medical'), false) AS health_medical,
           coalesce(bool_or(p.assigned_group = 'Automotive and Transport'), false) AS automotive_transport,
           coalesce(bool_or(p.assigned_group = 'Retail and Shopping'), false) AS retail_shopping,
           coalesce(bool_or(p.assigned_group = 'Beauty and Wellness'), false) AS beauty_wellness,
           coalesce(bool_or(p.assigned_group = 'Home Services and Construction'), false) AS home_services_construction,
           coalesce(bool_or(p.assigned_group = 'Education and Community'), false) AS education_community,
           coalesce(bool_or(p.assigned_group = 'Entertainment and Travel'), false) AS entertainment_travel,
           coalesce(bool_or(p.assigned_group = 'Industry and Manufacturing'), false) AS industry_manufacturing,
           coalesce(bool_or(p.assigned_group = 'Financial and Legal Services'), false) AS financial_legal_services
    FROM entries e LEFT JOIN pairs p ON e.entry = p.original_category
    GROUP BY e.business_id
), located AS (
    SELECT s.*,
           CASE WHEN regexp_full_match(right(regexp_replace(s.address, '^{{ws}}+|{{ws}}+$', '', 'g'), 5), '[0-9]{5}')
                THEN right(regexp_replace(s.address, '^{{ws}}+|{{ws}}+$', '', 'g'), 5) END AS zip
    FROM survivor s
), hour_pairs AS (
    SELECT gmap_id, list_transform(
               list_filter(hours, lambda x: len(x) = 2 AND x[1] IS NOT NULL AND x[2] IS NOT NULL),
               lambda x: {'day': regexp_replace(x[1], '^{{ws}}+|{{ws}}+$', '', 'g'),
                     'range': regexp_replace(x[2], '^{{ws}}+|{{ws}}+$', '', 'g')}) AS hp
    FROM located
), hour_json AS (
    SELECT gmap_id,
           to_json(map_from_entries(list_transform(
               list_filter(hp, lambda x, i: NOT list_contains(list_transform(hp[i + 1:], lambda y: y.day), x.day)),
               lambda x: {'k': x.day, 'v': x.range})))::VARCHAR AS hours_json
    FROM hour_pairs
), business AS (
    SELECT l.gmap_id AS business_id, l.name, l.description, l.address,
           lower(z.county) AS county, lower(z.city) AS city,
           l.latitude, l.longitude, l.avg_rating, l.num_of_reviews, l.url,
           coalesce(contains(lower(l.state), 'permanently closed'), false) AS is_permanently_closed,
           CASE WHEN l.hours IS NULL OR len(l.hours) = 0 THEN NULL
                WHEN h.hours_json IS NULL OR h.hours_json = '[]' THEN '{}' ELSE h.hours_json END AS hours,
           coalesce(array_to_string(l.category, ', '), '') AS original_category,
           g.new_category
    FROM located l
    LEFT JOIN zip_codes z ON l.zip = z.zip
    LEFT JOIN place_groups g ON l.gmap_id = g.business_id
    LEFT JOIN hour_json h ON l.gmap_id = h.gmap_id
), category AS (
    SELECT business_id, food_dining, health_medical, automotive_transport, retail_shopping,
           beauty_wellness, home_services_construction, education_community, entertainment_travel,
           industry_manufacturing, financial_legal_services
    FROM place_groups
)
