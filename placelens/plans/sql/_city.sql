cities AS (
    SELECT gmap_id, address,
           CASE WHEN regexp_extract(address, '([^,]+),\s*WA\s*\d', 0) <> '' THEN
               regexp_replace(regexp_extract(address, '([^,]+),\s*WA\s*\d', 1), '^{{ws}}+|{{ws}}+$', '', 'g') END AS run
    FROM places
), city_rows AS (
    SELECT gmap_id, address,
           CASE WHEN regexp_matches(run, '\d') THEN string_split_regex(run, '\s+')[-1] ELSE run END AS city
    FROM cities
)
