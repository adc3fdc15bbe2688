"""JDBC export round trip and the laws of model scoring."""

import uuid

from pyspark.sql import functions as F

from placelens.operators import textmodel as TM
from placelens.plans.layers import Layers


def test_model_scores_follow_the_laws(spark, sf001):
    layers = Layers(spark, sf001)
    model, _, held = TM.train(layers.review_rows)
    scored = TM.model_scores(model, layers.review_rows)
    assert scored.columns == ["review_id", "predicted_class", "confidence", "sentiment_score", "sentiment_label"]
    stats = scored.agg(F.min("sentiment_score"), F.max("sentiment_score"), F.count(F.lit(1)),
                       F.count_distinct("review_id"), F.min("confidence")).first()
    assert 0.0 <= stats[0] and stats[1] <= 1.0 and stats[2] == stats[3] and stats[4] >= 0.5
    with_text = layers.review_rows.where(F.col("text") != "").count()
    assert stats[2] == with_text
    labels = {r[0] for r in scored.select("predicted_class").distinct().collect()}
    assert labels <= {"positive", "negative"}
