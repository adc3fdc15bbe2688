validity AS (
    SELECT *,
        CASE
        WHEN regexp_replace(line, '^{{ws}}+|{{ws}}+$', '', 'g') = '' THEN false
        WHEN NOT json_valid(line) OR json_type(line) <> 'OBJECT' THEN false
        WHEN feed = 'review' THEN
            coalesce(json_type(line, '$.time') IN ('NULL', 'BIGINT', 'UBIGINT'), true)
            AND coalesce(json_type(line, '$.rating') IN ('NULL', 'BIGINT', 'UBIGINT'), true)
            AND coalesce(json_type(line, '$.rating') <> 'UBIGINT'
                         OR TRY_CAST(json_extract_string(line, '$.rating') AS INTEGER) IS NOT NULL, true)
            AND coalesce(json_type(line, '$.resp') IN ('NULL', 'OBJECT'), true)
            AND coalesce(json_type(line, '$.resp.time') IN ('NULL', 'BIGINT', 'UBIGINT'), true)
        WHEN feed = 'place' THEN
            coalesce(json_type(line, '$.num_of_reviews') IN ('NULL', 'BIGINT', 'UBIGINT'), true)
            AND coalesce(json_type(line, '$.num_of_reviews') <> 'UBIGINT'
                         OR TRY_CAST(json_extract_string(line, '$.num_of_reviews') AS INTEGER) IS NOT NULL, true)
            AND coalesce(json_type(line, '$.latitude') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT'), true)
            AND coalesce(json_type(line, '$.longitude') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT'), true)
            AND coalesce(json_type(line, '$.avg_rating') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT'), true)
            AND coalesce(json_type(line, '$.category') IN ('NULL', 'ARRAY'), true)
            AND coalesce(json_type(line, '$.hours') IN ('NULL', 'ARRAY'), true)
            AND coalesce(json_type(line, '$.hours') <> 'ARRAY' OR coalesce(list_bool_and(list_transform(
                    json_extract(line, '$.hours[*]'), lambda e: json_type(e) IN ('ARRAY', 'NULL'))), true), true)
            AND coalesce(json_type(line, '$.MISC') IN ('NULL', 'OBJECT'), true)
            AND coalesce(json_type(line, '$.MISC') <> 'OBJECT' OR coalesce(list_bool_and(list_transform(
                    json_keys(line, '$.MISC'),
                    lambda k: json_type(json_extract(line, '$.MISC'), '$."' || k || '"') IN ('ARRAY', 'NULL'))), true), true)
        ELSE false END AS is_valid
    FROM feed_lines
)
