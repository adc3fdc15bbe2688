CAST(count(*) AS BIGINT) AS total_reviews,
CAST(count(*) FILTER (WHERE sentiment_label = 'positive') AS BIGINT) AS positive_count,
CAST(count(*) FILTER (WHERE sentiment_label = 'neutral') AS BIGINT) AS neutral_count,
CAST(count(*) FILTER (WHERE sentiment_label = 'negative') AS BIGINT) AS negative_count,
CAST(sum(score_e4) AS BIGINT) AS s, CAST(count(score_e4) AS BIGINT) AS n
