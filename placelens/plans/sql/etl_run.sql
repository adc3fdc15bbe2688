-- Row counts of the seven gold tables (DuckDB dialect).
{{gold_counts}}
