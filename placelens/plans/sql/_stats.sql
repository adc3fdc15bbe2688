{{business}}, {{reviews}}, {{acc}},
monthly_parts AS (SELECT business_id, year, month, {{partials}} FROM acc GROUP BY ALL),
yearly_parts AS (SELECT business_id, year, {{partials}} FROM acc GROUP BY ALL),
total_parts AS (SELECT business_id, {{partials}}, min(date) AS first_review_date, max(date) AS last_review_date
                FROM acc GROUP BY ALL),
stats_monthly AS (SELECT business_id, year, month, {{measures}} FROM monthly_parts),
stats_yearly AS (SELECT business_id, year, {{measures}} FROM yearly_parts),
stats_total AS (SELECT business_id, {{measures}}, first_review_date, last_review_date FROM total_parts),
hot AS (SELECT gmap_id AS business_id FROM reviews WHERE gmap_id IS NOT NULL
        GROUP BY gmap_id ORDER BY count(*) DESC, gmap_id LIMIT 1)
