-- Lexicon score and label of every silver review (DuckDB dialect).
WITH {{review_rows}}, {{scored}}
SELECT review_id, text_score AS sentiment_score,
       CASE WHEN text_score > 0.6 THEN 'positive' WHEN text_score < 0.4 THEN 'negative' ELSE 'neutral' END AS sentiment_label
FROM lex_scores
