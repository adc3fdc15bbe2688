-- Gold routing of the scored silver reviews: routed, accepted.
routed AS (
    SELECT r.*,
           list_sort(list_filter([
               CASE WHEN r.business_id NOT IN (SELECT business_id FROM business) THEN 'orphan_business' END,
               CASE WHEN r.rating IS NOT NULL AND (r.rating < 1 OR r.rating > 5) THEN 'rating_range' END],
               lambda x: x IS NOT NULL)) AS reasons
    FROM silver_review r
), accepted AS (
    SELECT * FROM routed WHERE len(reasons) = 0
)
