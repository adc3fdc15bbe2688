"""Review sentiment: lexicon scoring, rating scoring, a trained text model,
labels, summaries and evaluation.

A *scorer* is an object with a ``name`` and a method
``score(rows) -> rows + text_score`` that scores the ``text`` column of
every row (``text_score`` in [0, 1]).  ``score_reviews`` uses it for rows
with text and falls back to the star rating for the rest.

Lexicon scoring follows the rule-based method of Hutto and Gilbert (VADER,
ICWSM 2014): per-word valences from a lexicon, raised by all-capital words
and degree words, flipped by a negation within three preceding words,
weighted around a contrastive "but", then pushed by exclamation marks.  The
sum ``s`` is normalised to ``s / sqrt(s^2 + alpha)``.  It runs as a Spark
job: words and their context are computed with array functions, exploded,
joined to the broadcast lexicon and summed per review as exact decimals,
so neither row order nor partitioning can change a score.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.functions.numeric import pct_2
from placelens.functions.sizing import broadcast_if_small
from placelens.functions.text import clean_review_text

POSITIVE_ABOVE = 0.6
NEGATIVE_BELOW = 0.4

# Rule words and constants of the lexicon scorer.
NEGATION_WORDS = [
    "not", "no", "never", "none", "nobody", "nothing", "neither", "nor", "nowhere",
    "cannot", "without", "isnt", "arent", "wasnt", "werent", "dont", "doesnt",
    "didnt", "cant", "couldnt", "wont", "wouldnt", "shouldnt", "hasnt", "havent", "hadnt",
]
BOOSTER_WORDS = [
    "very", "really", "so", "super", "extremely", "incredibly", "absolutely",
    "totally", "truly", "especially", "highly", "most", "quite", "too", "utterly",
]
DAMPENER_WORDS = [
    "barely", "hardly", "slightly", "somewhat", "marginally", "occasionally",
    "partly", "scarcely", "little", "less", "kinda", "sorta",
]
DEGREE_STEP = Decimal("0.293")        # added to |valence| per booster
DEGREE_DECAY = [Decimal("1"), Decimal("0.95"), Decimal("0.9")]  # by distance 1..3
CAPS_STEP = Decimal("0.733")          # added to |valence| for an all-caps word
NEGATION_FACTOR = Decimal("-0.74")
BEFORE_BUT = Decimal("0.5")
AFTER_BUT = Decimal("1.5")
EXCLAMATION_STEP = Decimal("0.292")
MAX_EXCLAMATIONS = 4
ALPHA = 15.0

_DEC = "decimal(18,8)"
UNITS = 10 ** 8  # fixed-point scale of the rule arithmetic
_WORD = r"[\p{L}\p{N}]+(?:['’][\p{L}]+)?"


def label_sentiment(score: Column, positive: float = POSITIVE_ABOVE,
                    negative: float = NEGATIVE_BELOW) -> Column:
    """Strictly above ``positive`` is positive, strictly below ``negative``
    negative; everything else, NULL included, neutral."""
    return (F.when(score > F.lit(positive), "positive")
            .when(score < F.lit(negative), "negative")
            .otherwise("neutral"))


def rating_score(rating: Column) -> Column:
    """(rating - 1) / 4; NULL for a NULL rating."""
    return (rating.cast("double") - 1.0) / 4.0


def confidence_to_score(df: DataFrame, class_col: str = "predicted_class",
                        confidence_col: str = "confidence") -> DataFrame:
    """Class and confidence -> ``sentiment_score`` and ``sentiment_label``:
    positive gives (1 + c) / 2, negative (1 - c) / 2, any other class 0.5;
    a NULL confidence counts as 0.5."""
    c = F.coalesce(F.col(confidence_col).cast("double"), F.lit(0.5))
    cls = F.col(class_col)
    score = (F.when(cls == "positive", (c + 1.0) / 2.0)
             .when(cls == "negative", (1.0 - c) / 2.0)
             .otherwise(F.lit(0.5)))
    return (df.withColumn("sentiment_score", score)
            .withColumn("sentiment_label", label_sentiment(F.col("sentiment_score"))))


def _in_capitals(word: Column) -> Column:
    return (word == F.upper(word)) & (word != F.lower(word))


class RatingScorer:
    """Scores every row by its star rating, with or without text."""

    name = "rating"

    def score(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("text_score", rating_score(F.col("rating")))


class LexiconScorer:
    """Rule-based lexicon scorer over any (token, valence) table."""

    name = "lexicon"

    def __init__(self, lexicon: DataFrame, alpha: float = ALPHA):
        self.lexicon = lexicon
        self.alpha = alpha

    def _lookup(self) -> DataFrame:
        """The lexicon by lower-case token, valences in units of 1e-8."""
        lex = (self.lexicon.where(F.col("token").isNotNull() & F.col("valence").isNotNull())
               .groupBy(F.lower("token").alias("token"))
               .agg((F.max(F.col("valence").cast(_DEC)) * UNITS).cast("long").alias("valence")))
        return broadcast_if_small(lex)

    @staticmethod
    def _word_hits(rows: DataFrame, id_col: str, text_col: str, lookup: DataFrame) -> DataFrame:
        """One row per lexicon word of each text, with its valence and the
        context the rules need: the three preceding words (array shifts,
        no per-word lambdas), whether all words are in capitals and the place
        of 'but'.  Most words are not in the lexicon, so whatever can wait is
        left until after the join."""
        text = F.coalesce(F.col(text_col), F.lit(""))
        words = rows.select(F.col(id_col).alias("_id"), F.contains(F.lower(text), F.lit("but")).alias("_has_but"),
                            F.regexp_extract_all(text, F.lit(_WORD), 0).alias("_w"))
        but = F.when(F.col("_has_but"), F.array_position(F.transform("_w", F.lower), "but").cast("int")).otherwise(F.lit(0))
        shifted = [F.concat(F.array_repeat(F.lit(None).cast("string"), k),
                            F.slice("_w", 1, F.greatest(F.size("_w") - k, F.lit(0)))).alias(f"_p{k}") for k in (1, 2, 3)]
        words = words.select("_id", "_w", *shifted, but.alias("_but"), F.exists("_w", lambda x: ~_in_capitals(x)).alias("_mixed"))
        exploded = words.select("_id", "_mixed", "_but", F.posexplode(F.arrays_zip("_w", "_p1", "_p2", "_p3")).alias("_pos", "z"))
        hits = exploded.withColumn("token", F.lower("z._w")).join(lookup, "token")
        return hits.select("_id", "_mixed", "_but", (F.col("_pos") + 1).alias("pos"), "valence", F.col("z._w").alias("word"),
                           *[F.lower(f"z._p{k}").alias(f"p{k}") for k in (1, 2, 3)])

    def valence_sums(self, rows: DataFrame, id_col: str = "review_id",
                     text_col: str = "text") -> DataFrame:
        """Per text with at least one lexicon word: the exact sum of its
        adjusted valences (``_id, valence_sum``).

        The rule arithmetic runs on longs in units of 1e-8: every constant
        is a multiple of 1e-5 and the lexicon has one decimal, so each step
        (including x 0.74, x 0.5 and x 1.5) is an exact integer operation.
        Each step is a column of its own and used once by the next: an expression
        that repeats them grows too large for the JVM to compile."""
        hits = self._word_hits(rows, id_col, text_col, self._lookup())
        negation = F.array(*[F.lit(w) for w in NEGATION_WORDS])

        def units(d: Decimal) -> int:
            return int(d * UNITS)

        def is_negation(w):
            return F.coalesce(F.array_contains(negation, F.translate(w, "'’", ""))
                              | w.endswith("n't") | w.endswith("n’t"), F.lit(False))

        def degree(w, k):
            step = units(DEGREE_STEP * DEGREE_DECAY[k - 1])
            return (F.when(w.isin(BOOSTER_WORDS), F.lit(step))
                    .when(w.isin(DAMPENER_WORDS), F.lit(-step)).otherwise(F.lit(0)))

        caps = F.when(F.col("_mixed") & _in_capitals(F.col("word")), F.lit(units(CAPS_STEP))).otherwise(F.lit(0))
        raised = caps + sum(degree(F.col(f"p{k}"), k) for k in (1, 2, 3))
        negated = is_negation(F.col("p1")) | is_negation(F.col("p2")) | is_negation(F.col("p3"))
        but_at, pos = F.col("_but"), F.col("pos")
        weight = (F.when((but_at == 0) | (pos == but_at), F.lit(10))
                  .when(pos < but_at, F.lit(int(BEFORE_BUT * 10))).otherwise(F.lit(int(AFTER_BUT * 10))))
        steps = hits.select("_id", "valence", raised.cast("long").alias("_raised"), weight.alias("_weight"),
                            F.when(negated, F.lit(int(NEGATION_FACTOR * 100))).otherwise(F.lit(100)).alias("_factor"))
        boosted = F.col("valence") + F.signum("valence").cast("long") * F.col("_raised")
        flipped = (boosted * F.col("_factor") / 100).cast("long")
        adjusted = (flipped * F.col("_weight") / 10).cast("long")
        total = F.sum(adjusted).cast("decimal(38,0)") / F.lit(UNITS).cast("decimal(10,0)")
        return steps.groupBy("_id").agg(total.cast("decimal(28,8)").alias("valence_sum"))

    def score(self, rows: DataFrame, id_col: str = "review_id", text_col: str = "text") -> DataFrame:
        sums = self.valence_sums(rows, id_col, text_col).withColumnRenamed("_id", id_col)
        joined = rows.join(sums, id_col, "left")
        s = F.col("valence_sum").cast("double")
        text = F.coalesce(F.col(text_col), F.lit(""))
        bangs = F.least(F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit(""))),
                        F.lit(MAX_EXCLAMATIONS))
        pushed = s + F.signum(s) * bangs * float(EXCLAMATION_STEP)
        compound = pushed / F.sqrt(pushed * pushed + F.lit(self.alpha))
        score = F.when(s.isNull() | (s == 0), F.lit(0.5)).otherwise(F.round((compound + 1.0) / 2.0, 4))
        return joined.withColumn("text_score", score).drop("valence_sum")


def score_reviews(rows: DataFrame, scorer) -> DataFrame:
    """Adds ``sentiment_score`` and ``sentiment_label``.  Rows with text get
    the scorer's text score; the others get (rating - 1) / 4.  Text always
    wins over the rating."""
    scored = (scorer or RatingScorer()).score(rows)
    has_text = F.coalesce(F.col("text"), F.lit("")) != ""
    score = F.when(has_text, F.col("text_score")).otherwise(rating_score(F.col("rating")))
    return (scored.withColumn("sentiment_score", score)
            .withColumn("sentiment_label", label_sentiment(F.col("sentiment_score")))
            .drop("text_score"))


def lexicon_scores(review: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``review_id, sentiment_score, sentiment_label`` from the lexicon only;
    blank text and text without lexicon words score exactly 0.5."""
    scored = LexiconScorer(lexicon).score(review.select("review_id", "text"))
    return (scored.select("review_id", F.col("text_score").alias("sentiment_score"))
            .withColumn("sentiment_label", label_sentiment(F.col("sentiment_score"))))


def sentiment_summary(scored: DataFrame, method: str) -> DataFrame:
    """One row: total, count and share per label, and the scoring method
    ('rating' when no row had text).  Empty input gives zeros."""
    lab = F.col("sentiment_label")
    agg = scored.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(lab == "positive").alias("positive_count"),
        F.count_if(lab == "neutral").alias("neutral_count"),
        F.count_if(lab == "negative").alias("negative_count"),
        F.count_if(F.coalesce(F.col("text"), F.lit("")) != "").alias("_with_text"))
    zero = F.lit(0).cast("decimal(5,2)")
    return agg.select(
        "total", "positive_count", "neutral_count", "negative_count",
        F.coalesce(pct_2("positive_count", "total"), zero).alias("positive_pct"),
        F.coalesce(pct_2("neutral_count", "total"), zero).alias("neutral_pct"),
        F.coalesce(pct_2("negative_count", "total"), zero).alias("negative_pct"),
        F.when(F.col("_with_text") > 0, F.lit(method)).otherwise(F.lit("rating")).alias("method"))


def evaluate_labels(cases: DataFrame, scorer) -> DataFrame:
    """Labelled sentences through a scorer: counts per (expected, predicted)
    label pair and whether the pair passes.  Text is cleaned as review text;
    blank or NULL text is neutral."""
    rows = cases.select(F.col("case_id").cast("string").alias("review_id"),
                        clean_review_text("text").alias("text"), "expected_label")
    scored = scorer.score(rows)
    score = F.when(F.col("text") != "", F.col("text_score")).otherwise(F.lit(0.5))
    predicted = label_sentiment(F.coalesce(score, F.lit(0.5)))
    return (scored.select("expected_label", predicted.alias("predicted_label"))
            .groupBy("expected_label", "predicted_label").count()
            .select("expected_label", "predicted_label", F.col("count").alias("cases"),
                    (F.col("expected_label") == F.col("predicted_label")).alias("passed")))
