"""A trained text sentiment classifier (Spark ML).

Star ratings serve as weak labels: 4 and 5 stars positive, 1 and 2
negative.  The pipeline is word and word-pair hashing with IDF weights and
a logistic regression, all distributed Spark ML stages.  The held-out part
is chosen by a hash of ``review_id`` (1,000 hash buckets; the cut-off
bucket is picked from per-bucket counts so the held-out share lands within
a tenth of a percent of the target), so the split is the same on every run
and on any partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.operators.sentiment import confidence_to_score

HASH_BUCKETS = 1000
NUM_FEATURES = 1 << 15


def training_rows(review: DataFrame) -> DataFrame:
    """Rows with text and a rating of 1, 2, 4 or 5, labelled 1 (positive)
    or 0 (negative)."""
    return (review.where((F.col("text") != "") & F.col("rating").isin(1, 2, 4, 5))
            .select("review_id", "text", F.when(F.col("rating") >= 4, 1.0).otherwise(0.0).alias("label")))


def split_heldout(rows: DataFrame, fraction: float = 0.2):
    """(train, heldout) split by a hash of ``review_id``."""
    bucket = F.pmod(F.xxhash64("review_id"), F.lit(HASH_BUCKETS))
    tagged = rows.withColumn("_bucket", bucket)
    counts = sorted((r["_bucket"], r["count"]) for r in tagged.groupBy("_bucket").count().collect())
    total = sum(c for _, c in counts)
    best_cut, best_gap, running = 0, float("inf"), 0
    for b, c in counts:  # at most HASH_BUCKETS small rows
        running += c
        gap = abs(running / total - fraction) if total else 0.0
        if gap < best_gap:
            best_cut, best_gap = b + 1, gap
    held = F.col("_bucket") < best_cut
    return tagged.where(~held).drop("_bucket"), tagged.where(held).drop("_bucket")


def sentiment_pipeline() -> Pipeline:
    tok = RegexTokenizer(inputCol="text", outputCol="_words", pattern=r"[^\p{L}\p{N}']+", toLowercase=True)
    pairs = NGram(n=2, inputCol="_words", outputCol="_pairs")
    tf1 = HashingTF(inputCol="_words", outputCol="_tf1", numFeatures=NUM_FEATURES)
    tf2 = HashingTF(inputCol="_pairs", outputCol="_tf2", numFeatures=NUM_FEATURES)
    both = VectorAssembler(inputCols=["_tf1", "_tf2"], outputCol="_tf")
    idf = IDF(inputCol="_tf", outputCol="_features", minDocFreq=2)
    lr = LogisticRegression(featuresCol="_features", labelCol="label", predictionCol="_prediction",
                            probabilityCol="_probability", rawPredictionCol="_raw",
                            maxIter=30, regParam=0.01)
    return Pipeline(stages=[tok, pairs, tf1, tf2, both, idf, lr])


def train(review: DataFrame, fraction: float = 0.2):
    """Fit on the training part; returns (model, train rows, held-out rows)."""
    rows = training_rows(review)
    tr, held = split_heldout(rows, fraction)
    model = sentiment_pipeline().fit(tr)
    return model, tr, held


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``predicted_class`` and its ``confidence`` for each row's text; the
    pipeline's helper columns are dropped."""
    out = model.transform(rows)
    prob = vector_to_array(F.col("_probability"))
    cls = F.when(F.col("_prediction") == 1.0, "positive").otherwise("negative")
    conf = F.greatest(prob[0], prob[1])
    helper = [c for c in out.columns if c.startswith("_")]
    return out.withColumn("predicted_class", cls).withColumn("confidence", conf).drop(*helper)


def evaluate(model: PipelineModel, train_rows: DataFrame, held: DataFrame) -> DataFrame:
    """One row: train and held-out sizes, held-out accuracy and the share of
    the larger class in the held-out part."""
    scored = predict(model, held).withColumn(
        "_hit", (F.col("predicted_class") == F.when(F.col("label") == 1.0, "positive").otherwise("negative")))
    stats = scored.agg(F.count(F.lit(1)).alias("n"), F.count_if("_hit").alias("hits"),
                       F.count_if(F.col("label") == 1.0).alias("pos")).first()
    n_train = train_rows.count()
    n, hits, pos = stats["n"], stats["hits"], stats["pos"]
    spark = held.sparkSession
    acc = hits / n if n else 0.0
    major = max(pos, n - pos) / n if n else 0.0
    return spark.createDataFrame([(n_train, n, float(acc), float(major))],
                                 "train_rows long, heldout_rows long, accuracy double, majority_accuracy double")


class ModelScorer:
    """A fitted pipeline as a text scorer for ``score_reviews``."""

    name = "model"

    def __init__(self, model: PipelineModel):
        self.model = model

    def score(self, rows: DataFrame) -> DataFrame:
        has_text = F.coalesce(F.col("text"), F.lit("")) != ""
        with_text = predict(self.model, rows.where(has_text))
        scored = confidence_to_score(with_text).select(
            *rows.columns, F.col("sentiment_score").alias("text_score"))
        rest = rows.where(~has_text).withColumn("text_score", F.lit(None).cast("double"))
        return scored.unionByName(rest)


def model_scores(model: PipelineModel, review: DataFrame) -> DataFrame:
    """``review_id, predicted_class, confidence, sentiment_score,
    sentiment_label`` for rows with text."""
    rows = review.where(F.col("text") != "").select("review_id", "text")
    return confidence_to_score(predict(model, rows)).select(
        "review_id", "predicted_class", "confidence", "sentiment_score", "sentiment_label")
