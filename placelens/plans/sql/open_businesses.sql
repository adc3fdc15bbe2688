-- Businesses open on Friday at 18:30 (DuckDB dialect).
WITH {{business}}, days AS (
    SELECT business_id, day, upper(regexp_replace(regexp_replace(json_extract_string(hours, '$."' || day || '"'), '{{ws}}', '', 'g'), '[\p{Pd}−]', '-', 'g')) AS "text"
    FROM business, (VALUES ('Thursday'), ('Friday')) AS d(day) WHERE NOT is_permanently_closed
), items AS (
    SELECT business_id, day, unnest(string_split("text", ',')) AS item FROM days
    WHERE regexp_full_match("text", '((1[0-2]|[1-9])(:[0-5]\d)?([AP]M)?-(1[0-2]|[1-9])(:[0-5]\d)?[AP]M(,|$))+') AND NOT "text" LIKE '%,'
), clocks AS (
    SELECT business_id, day, string_split(item, '-')[1] || CASE WHEN item LIKE '%M-%' THEN '' ELSE right(item, 2) END AS opens, string_split(item, '-')[2] AS closes FROM items
), times AS (
    SELECT business_id, day, strptime(CASE WHEN opens LIKE '%:%' THEN opens ELSE replace(replace(opens, 'AM', ':00AM'), 'PM', ':00PM') END, '%I:%M%p') AS opens,
           strptime(CASE WHEN closes LIKE '%:%' THEN closes ELSE replace(replace(closes, 'AM', ':00AM'), 'PM', ':00PM') END, '%I:%M%p') AS closes FROM clocks
), spans AS (
    SELECT business_id, opens + shift AS opens, closes + shift + CASE WHEN closes <= opens THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END AS closes
    FROM (SELECT *, CASE day WHEN 'Thursday' THEN INTERVAL (-1) DAY ELSE INTERVAL 0 DAY END AS shift FROM times)
), found AS (
    SELECT business_id, date_diff('minute', TIMESTAMP '1900-01-01 18:30', closes) AS minutes_left FROM spans
    WHERE opens <= TIMESTAMP '1900-01-01 18:30' AND closes > TIMESTAMP '1900-01-01 18:30'
), all_day AS (
    SELECT business_id FROM days WHERE day = 'Friday' AND "text" = 'OPEN24HOURS'
)
SELECT 'Friday' AS weekday, '18:30' AS "time", business_id, CAST(max(minutes_left) AS INTEGER) AS minutes_left
FROM found WHERE business_id NOT IN (SELECT business_id FROM all_day) GROUP BY business_id
UNION ALL SELECT 'Friday', '18:30', business_id, NULL FROM all_day
