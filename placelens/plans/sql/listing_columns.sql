-- Display fields of listing cards (DuckDB dialect).
WITH {{business}}
SELECT business_id,
       CASE WHEN address IS NOT NULL AND address NOT IN ('', 'null') THEN address
            WHEN city IS NOT NULL AND city NOT IN ('', 'null') AND county IS NOT NULL AND county NOT IN ('', 'null')
                THEN city || ', ' || county
            ELSE 'Address not available' END AS display_address,
       CAST(coalesce(round(avg_rating), 0) AS INTEGER) AS stars,
       CASE WHEN length(cat) > 40 THEN substring(cat, 1, 40) || '...' ELSE cat END AS category_text,
       CASE WHEN description IS NOT NULL AND description NOT IN ('', 'null') THEN description
            ELSE 'No description available' END AS display_description
FROM (SELECT *, CASE WHEN original_category IS NOT NULL AND original_category NOT IN ('', 'null')
                     THEN original_category ELSE 'Uncategorized' END AS cat FROM business)
