-- Opening hours as one row per known weekday (DuckDB dialect).
WITH {{business}}, k AS (
    SELECT business_id, hours, unnest(json_keys(hours)) AS day FROM business
    WHERE hours IS NOT NULL AND json_valid(hours) AND json_type(hours) = 'OBJECT'
)
SELECT business_id, day,
       CAST(list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'], day) AS INTEGER) AS day_index,
       json_extract_string(hours, '$."' || day || '"') AS "range"
FROM k WHERE day IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday')
