-- Validity of every landed line against its feed's typed schema (DuckDB dialect).
WITH {{validity}}
SELECT line_id, feed, file_name, line_no, is_valid FROM validity
