acc AS (
    SELECT *, CAST(year("time") AS INTEGER) AS year, CAST(month("time") AS INTEGER) AS month,
           CAST("time" AS DATE) AS date, CAST(round(sentiment_score * 10000) AS BIGINT) AS score_e4
    FROM accepted
)
