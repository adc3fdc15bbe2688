-- Silver reviews kept out of gold, with the broken rules (DuckDB dialect).
WITH {{business}}, {{reviews}}
SELECT review_id, business_id, rating, reasons FROM routed WHERE len(reasons) > 0
