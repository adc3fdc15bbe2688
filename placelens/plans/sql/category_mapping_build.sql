-- Best group per feed category by seed-word overlap (DuckDB dialect).
WITH vocab AS (
    SELECT DISTINCT c AS original_category FROM (
        SELECT regexp_replace(unnest(category), '^{{ws}}+|{{ws}}+$', '', 'g') AS c FROM places)
    WHERE c IS NOT NULL AND c <> ''
), groups AS (
    SELECT group_name, coalesce(list_position(['Food and Dining', 'Health and Medical', 'Automotive and Transport',
        'Retail and Shopping', 'Beauty and Wellness', 'Home Services and Construction', 'Education and Community',
        'Entertainment and Travel', 'Industry and Manufacturing', 'Financial and Legal Services'], group_name) - 1, 10)
        AS group_order, seeds
    FROM group_seeds
), seed_words AS (
    SELECT DISTINCT group_name, group_order, lower(unnest(seeds)) AS word FROM groups
), words AS (
    SELECT DISTINCT original_category, unnest(regexp_extract_all(lower(original_category), '[\p{L}\p{N}]+')) AS word
    FROM vocab
), matches AS (
    SELECT w.original_category, s.group_name, s.group_order, count(*) AS m
    FROM words w JOIN seed_words s USING (word) GROUP BY ALL
), best AS (
    SELECT original_category, sum(m) OVER (PARTITION BY original_category) AS total, m, group_name,
           row_number() OVER (PARTITION BY original_category ORDER BY m DESC, group_order ASC) AS rn
    FROM matches
)
SELECT v.original_category, coalesce(b.group_name, 'Food and Dining') AS assigned_group,
       round((coalesce(b.m, 0) + 1.0) / (coalesce(b.total, 0) + 10.0), 4) AS confidence_score
FROM vocab v LEFT JOIN (SELECT * FROM best WHERE rn = 1) b USING (original_category)
