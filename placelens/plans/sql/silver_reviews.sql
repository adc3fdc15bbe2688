-- Silver reviews scored by the lexicon (DuckDB dialect).
WITH {{review_rows}}, {{scored}}
SELECT * FROM silver_review
