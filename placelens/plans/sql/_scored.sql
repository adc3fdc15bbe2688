-- Lexicon scoring of review_rows and the scored silver reviews: silver_review.
lex AS (
    SELECT lower(token) AS token, max(CAST(valence AS DECIMAL(18,8))) AS valence FROM lexicon
    WHERE token IS NOT NULL AND valence IS NOT NULL GROUP BY 1
), lex_words AS (
    SELECT review_id, "text", regexp_extract_all("text", '[\p{L}\p{N}]+(?:[''’][\p{L}]+)?') AS w
    FROM review_rows
), lex_ctx AS (
    SELECT review_id, w, list_transform(w, lambda x: lower(x)) AS lw,
           coalesce(list_bool_or(list_transform(w, lambda x: x = upper(x) AND x <> lower(x))), false)
           AND coalesce(list_bool_or(list_transform(w, lambda x: NOT (x = upper(x) AND x <> lower(x)))), false) AS capdiff
    FROM lex_words
), lex_pos AS (
    SELECT review_id, w, lw, capdiff, coalesce(list_position(lw, 'but'), 0) AS but_at,
           unnest(generate_series(1, len(w))) AS pos
    FROM lex_ctx
), lex_hits AS (
    SELECT p.review_id, p.capdiff, p.but_at, p.pos, p.w[p.pos] AS word, l.valence,
           CASE WHEN p.pos > 1 THEN p.lw[p.pos - 1] END AS p1,
           CASE WHEN p.pos > 2 THEN p.lw[p.pos - 2] END AS p2,
           CASE WHEN p.pos > 3 THEN p.lw[p.pos - 3] END AS p3
    FROM lex_pos p JOIN lex l ON p.lw[p.pos] = l.token
), lex_rules AS (
    SELECT review_id, valence, but_at, pos,
           capdiff AND word = upper(word) AND word <> lower(word) AS caps,
           list_bool_or(list_transform([p1, p2, p3], lambda q: q IS NOT NULL AND (
               replace(replace(q, '''', ''), '’', '') IN ('not', 'no', 'never', 'none', 'nobody', 'nothing',
                   'neither', 'nor', 'nowhere', 'cannot', 'without', 'isnt', 'arent', 'wasnt', 'werent', 'dont',
                   'doesnt', 'didnt', 'cant', 'couldnt', 'wont', 'wouldnt', 'shouldnt', 'hasnt', 'havent', 'hadnt')
               OR suffix(q, 'n''t') OR suffix(q, 'n’t')))) AS negated,
           CAST(0 AS DECIMAL(18,8))
           + CASE WHEN p1 IN ('very', 'really', 'so', 'super', 'extremely', 'incredibly', 'absolutely', 'totally',
                              'truly', 'especially', 'highly', 'most', 'quite', 'too', 'utterly') THEN 0.293
                  WHEN p1 IN ('barely', 'hardly', 'slightly', 'somewhat', 'marginally', 'occasionally', 'partly',
                              'scarcely', 'little', 'less', 'kinda', 'sorta') THEN -0.293 ELSE 0 END
           + CASE WHEN p2 IN ('very', 'really', 'so', 'super', 'extremely', 'incredibly', 'absolutely', 'totally',
                              'truly', 'especially', 'highly', 'most', 'quite', 'too', 'utterly') THEN 0.27835
                  WHEN p2 IN ('barely', 'hardly', 'slightly', 'somewhat', 'marginally', 'occasionally', 'partly',
                              'scarcely', 'little', 'less', 'kinda', 'sorta') THEN -0.27835 ELSE 0 END
           + CASE WHEN p3 IN ('very', 'really', 'so', 'super', 'extremely', 'incredibly', 'absolutely', 'totally',
                              'truly', 'especially', 'highly', 'most', 'quite', 'too', 'utterly') THEN 0.2637
                  WHEN p3 IN ('barely', 'hardly', 'slightly', 'somewhat', 'marginally', 'occasionally', 'partly',
                              'scarcely', 'little', 'less', 'kinda', 'sorta') THEN -0.2637 ELSE 0 END AS degree
    FROM lex_hits
), lex_adjusted AS (
    SELECT review_id,
           (CASE WHEN negated THEN -0.74 ELSE 1 END)
           * (CASE WHEN but_at = 0 THEN 1 WHEN pos < but_at THEN 0.5 WHEN pos > but_at THEN 1.5 ELSE 1 END)
           * (valence + sign(valence) * (CASE WHEN caps THEN 0.733 ELSE 0 END) + sign(valence) * degree) AS v
    FROM lex_rules
), lex_sums AS (
    SELECT review_id, sum(v) AS s FROM lex_adjusted GROUP BY review_id
), lex_scores AS (
    SELECT r.review_id,
           CASE WHEN x.s IS NULL OR x.s = 0 THEN 0.5 ELSE round((
               (CAST(x.s AS DOUBLE) + sign(CAST(x.s AS DOUBLE))
                   * least(length(r."text") - length(replace(r."text", '!', '')), 4) * 0.292)
               / sqrt(power(CAST(x.s AS DOUBLE) + sign(CAST(x.s AS DOUBLE))
                   * least(length(r."text") - length(replace(r."text", '!', '')), 4) * 0.292, 2) + 15.0)
               + 1.0) / 2.0, 4) END AS text_score
    FROM review_rows r LEFT JOIN lex_sums x ON r.review_id = x.review_id
), silver_review AS (
    SELECT r.review_id, r.business_id, r.customer_id, r."time", r.rating, r."text",
           CASE WHEN r."text" <> '' THEN l.text_score ELSE CAST(r.rating - 1 AS DOUBLE) / 4.0 END AS sentiment_score,
           CASE WHEN (CASE WHEN r."text" <> '' THEN l.text_score ELSE CAST(r.rating - 1 AS DOUBLE) / 4.0 END) > 0.6 THEN 'positive'
                WHEN (CASE WHEN r."text" <> '' THEN l.text_score ELSE CAST(r.rating - 1 AS DOUBLE) / 4.0 END) < 0.4 THEN 'negative'
                ELSE 'neutral' END AS sentiment_label,
           r.has_response, r.response_latency_hrs
    FROM review_rows r JOIN lex_scores l ON r.review_id = l.review_id
)
