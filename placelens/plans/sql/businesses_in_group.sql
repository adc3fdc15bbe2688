-- Places flagged for food and dining (DuckDB dialect).
WITH {{business}}
SELECT b.business_id, b.name FROM business b JOIN category c USING (business_id) WHERE c.food_dining
