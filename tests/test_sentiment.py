"""Sentiment scoring: the lexicon scorer against a plain-Python version of
the same rules, thresholds, the confidence mapping and evaluation."""

import math
import os
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from placelens.operators import sentiment as SE
from placelens.plans import jobs

LEXICON = {"good": Decimal("1.9"), "bad": Decimal("-2.5"), "great": Decimal("3.1"),
           "awful": Decimal("-2.0"), "never": Decimal("-1.0"), "fine": Decimal("0.5")}

# Made-up review sentences covering each rule, plus odd text.
TEXTS = [
    "good", "Good food.", "GOOD food", "GOOD FOOD", "very good", "really very good",
    "not good", "never good", "isn't good", "don't like it", "good but bad", "bad but good",
    "The food was good!!!", "awful!!!!!!", "barely good", "so so bad", "nothing here",
    "", "   ", "é good ✓ emoji 😀 good", "good\tgood\nbad", "not very good at all",
    "It was fine, not great but not awful either.",
]


def python_score(text: str, lexicon: dict) -> float:
    words = re.findall(r"[^\W_]+(?:['’][^\W\d_]+)?", text)
    lw = [w.lower() for w in words]

    def caps(w):
        return w == w.upper() and w != w.lower()

    capdiff = any(caps(w) for w in words) and any(not caps(w) for w in words)
    but = lw.index("but") + 1 if "but" in lw else 0

    def neg(w):
        return w is not None and (w.replace("'", "").replace("’", "") in SE.NEGATION_WORDS
                                  or w.endswith("n't") or w.endswith("n’t"))

    def deg(w):
        if w in SE.BOOSTER_WORDS:
            return SE.DEGREE_STEP
        if w in SE.DAMPENER_WORDS:
            return -SE.DEGREE_STEP
        return Decimal(0)

    total = None
    for i, w in enumerate(lw):
        if w not in lexicon:
            continue
        v = lexicon[w]
        sign = Decimal((v > 0) - (v < 0))
        prev = [lw[i - k] if i - k >= 0 else None for k in (1, 2, 3)]
        degree = sum((deg(p) * SE.DEGREE_DECAY[k] if p else Decimal(0)) for k, p in enumerate(prev))
        v = v + sign * (SE.CAPS_STEP if capdiff and caps(words[i]) else 0) + sign * degree
        if any(neg(p) for p in prev):
            v = v * SE.NEGATION_FACTOR
        pos = i + 1
        factor = 1 if but == 0 else (SE.BEFORE_BUT if pos < but else SE.AFTER_BUT if pos > but else 1)
        v = v * Decimal(factor)
        total = v if total is None else total + v
    if total is None or total == 0:
        return 0.5
    s = float(total)
    bangs = min(text.count("!"), SE.MAX_EXCLAMATIONS)
    s = s + math.copysign(1, s) * bangs * float(SE.EXCLAMATION_STEP)
    compound = s / math.sqrt(s * s + SE.ALPHA)
    return round((compound + 1) / 2, 4)


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame([(k, v) for k, v in LEXICON.items()], "token string, valence decimal(3,1)")


def test_lexicon_scorer_matches_python_rules(spark, lexicon):
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(TEXTS)], "review_id string, text string")
    got = {r["review_id"]: r["text_score"] for r in SE.LexiconScorer(lexicon).score(rows).collect()}
    for i, t in enumerate(TEXTS):
        assert got[str(i)] == pytest.approx(python_score(t, LEXICON), abs=1e-4), t


def test_lexicon_laws(spark, lexicon):
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(TEXTS)], "review_id string, text string")
    a = {r[0]: r[1] for r in SE.LexiconScorer(lexicon).score(rows).select("review_id", "text_score").collect()}
    b = {r[0]: r[1] for r in SE.LexiconScorer(lexicon).score(rows.repartition(7).orderBy(F.rand(3)))
         .select("review_id", "text_score").collect()}
    assert a == b
    assert all(0.0 <= v <= 1.0 for v in a.values())
    plain = spark.createDataFrame([("1", "the room"), ("2", "the room good")], "review_id string, text string")
    s = {r[0]: r[1] for r in SE.LexiconScorer(lexicon).score(plain).select("review_id", "text_score").collect()}
    assert s["1"] == 0.5 and s["2"] > s["1"]


def test_labels_and_confidence_mapping(spark):
    df = spark.createDataFrame([
        ("a", "positive", 0.9), ("b", "negative", 0.9), ("c", "positive", None), ("d", "other", 0.9),
        ("e", None, 0.3), ("f", "positive", 0.2), ("g", "negative", 0.2), ("h", "Positive", 1.0),
    ], "review_id string, predicted_class string, confidence double")
    out = {r["review_id"]: (r["sentiment_score"], r["sentiment_label"]) for r in SE.confidence_to_score(df).collect()}
    assert out["a"] == (pytest.approx(0.95), "positive")
    assert out["b"] == (pytest.approx(0.05), "negative")
    assert out["c"] == (pytest.approx(0.75), "positive")
    assert out["d"] == (0.5, "neutral") and out["e"] == (0.5, "neutral") and out["h"] == (0.5, "neutral")
    assert out["f"] == (pytest.approx(0.6), "neutral") and out["g"] == (pytest.approx(0.4), "neutral")
    edge = spark.createDataFrame([(0.4,), (0.6,), (None,), (0.6000001,), (0.3999999,)], "s double")
    labels = [r[0] for r in edge.select(SE.label_sentiment(F.col("s"))).collect()]
    assert labels == ["neutral", "neutral", "neutral", "positive", "negative"]


def test_sentiment_eval_counts_every_case(spark, sf001):
    df = jobs.sentiment_eval(spark, sf001)
    rows = df.collect()
    cases = spark.read.parquet(os.path.join(sf001, "sentiment_cases.parquet"))
    assert sum(r["cases"] for r in rows) == cases.count()
    assert all(r["passed"] == (r["expected_label"] == r["predicted_label"]) for r in rows)
    blank = cases.where(F.coalesce(F.trim("text"), F.lit("")) == "").count()
    nn = [r for r in rows if r["expected_label"] == "neutral" and r["predicted_label"] == "neutral"]
    assert blank == 0 or (nn and nn[0]["cases"] >= blank)


def test_summary_of_empty_input_is_zeros(spark):
    empty = spark.createDataFrame([], "sentiment_label string, text string")
    row = SE.sentiment_summary(empty, "lexicon").collect()[0]
    assert row["total"] == 0 and row["positive_count"] == 0 and float(row["positive_pct"]) == 0.0
    assert row["method"] == "rating"


def test_model_beats_majority_class(spark, sf001):
    row = jobs.sentiment_model_train(spark, sf001).collect()[0]
    share = row["heldout_rows"] / (row["heldout_rows"] + row["train_rows"])
    assert abs(share - 0.2) <= 0.01
    assert row["accuracy"] > row["majority_accuracy"]
