{{review_rows}}, {{scored}}, {{routing}}
