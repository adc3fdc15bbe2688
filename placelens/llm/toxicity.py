"""Toxicity scores from a character n-gram classifier.

Texts become sets of hashed character n-grams.  From labelled texts come
naive Bayes log-count ratios: how much more often an n-gram occurs in toxic
texts than in others.  A logistic regression over n-grams scaled by these
ratios gives the score.  Character n-grams catch inflected and joined forms
that a word list misses.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.llm.shingles import distinct
from placelens.llm.storage import keep

#: Labelled texts the classifier learns from, drawn by a hash of their id;
#: more do not make it better, and all of them fit a few tasks.
MAX_TRAINING_TEXTS = 20_000
#: Tasks of each training step.  Training takes many short steps over the few
#: texts drawn, which must not have as many tasks as the whole corpus.
TRAINING_TASKS = 12
SIZES = (3, 4, 5, 6)
BUCKET_BITS = 20
BLOCKS = 64
FEATURES = 4096
_FACTOR, _SPREAD = np.uint32(0x01000193), np.uint32(0x9E3779B1)


class Model(NamedTuple):
    """``weights`` by n-gram bucket (zero for most) and the intercept."""
    weights: np.ndarray
    intercept: float


def ngram_buckets(text: str | None) -> np.ndarray:
    """A bucket for each character n-gram of the text, with repeats.  Letter
    case does not matter; a text without n characters has no n-grams."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32)
    found, mixed = [], codes
    for n in range(2, SIZES[-1] + 1):
        if len(codes) < n:
            break
        mixed = mixed[:-1] * _FACTOR ^ codes[n - 1:]
        if n in SIZES:
            found.append((mixed * _SPREAD) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def score(text: str | None, model: Model) -> float:
    """Probability that the text is toxic."""
    buckets = ngram_buckets(text)
    known = distinct(buckets[model.weights[buckets] != 0])
    return float(1 / (1 + np.exp(-model.intercept - model.weights[known].sum())))


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts that hold each bucket, by label; one partial count per task, in
    blocks of neighbouring buckets."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            counts[label][distinct(ngram_buckets(text))] += 1
    clean, toxic = counts.reshape(2, BLOCKS, -1)
    yield pd.DataFrame({"block": range(BLOCKS), "clean": [c.tobytes() for c in clean], "toxic": [c.tobytes() for c in toxic]})


def _summed(parts: pd.DataFrame) -> pd.DataFrame:
    """The counts of one block over all tasks, for buckets of at least three texts."""
    clean, toxic = (np.sum([np.frombuffer(part, np.int32) for part in parts[side]], axis=0) for side in ("clean", "toxic"))
    often = np.flatnonzero(clean + toxic > 2)
    return pd.DataFrame({"bucket": parts["block"].iloc[0] * len(clean) + often, "clean": clean[often], "toxic": toxic[often]})


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "toxic", max_texts: int = MAX_TRAINING_TEXTS) -> Model:
    """Fit the classifier on at most ``max_texts`` labelled texts.

    Rows without key or label are left out.  Without texts of both labels
    nothing can be learnt, and every score is the share of toxic labels."""
    known = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).cast("int").alias("label"))
    drawn = known.orderBy(F.xxhash64(key), key).limit(max_texts)
    texts = keep(documents.select(key, F.col(text).alias("text")).join(F.broadcast(drawn), key).select("text", "label").repartition(TRAINING_TASKS))
    sizes = dict(texts.groupBy("label").count().collect())
    n_clean, n_toxic = sizes.get(0, 0), sizes.get(1, 0)
    weights = np.zeros(1 << BUCKET_BITS)
    if not n_clean or not n_toxic:
        share = (n_toxic + 1) / (n_clean + n_toxic + 2)
        return Model(weights, float(np.log(share / (1 - share))))

    toxic, clean = F.col("toxic"), F.col("clean")
    ratio = F.log((toxic + 1) / (n_toxic + 2)) - F.log((clean + 1) / (n_clean + 2))
    counts = texts.mapInPandas(_counts, "block int, clean binary, toxic binary").groupBy("block").applyInPandas(
        _summed, "bucket int, clean long, toxic long")
    # The n-grams whose share differs most for its standard error.
    pooled = (toxic + clean) / (n_toxic + n_clean)
    contrast = F.abs(toxic / n_toxic - clean / n_clean) / F.sqrt(pooled * (1 - pooled) * (1 / n_toxic + 1 / n_clean) + 1e-9)
    chosen = counts.select("bucket", ratio.alias("ratio"), contrast.alias("contrast")).orderBy(
        F.desc("contrast"), "bucket").limit(FEATURES).toPandas()
    if chosen.empty:
        return Model(weights, float(np.log(n_toxic / n_clean)))
    place = np.full(1 << BUCKET_BITS, -1)
    place[chosen["bucket"]] = np.arange(len(chosen))
    ratios = chosen["ratio"].to_numpy()

    @F.udf(VectorUDT())
    def features(value):
        own = place[ngram_buckets(value)]
        own = distinct(own[own >= 0])
        return SparseVector(len(ratios), own, ratios[own])

    rows = texts.select(features("text").alias("features"), F.col("label").cast("double").alias("label"))
    fitted = LogisticRegression(regParam=0.001, standardization=False, maxIter=60).fit(rows)
    weights[chosen["bucket"]] = fitted.coefficients.toArray() * ratios
    return Model(weights, fitted.intercept)


def toxicity_scores(df: DataFrame, model: Model, text: str = "text", into: str = "score") -> DataFrame:
    """Add the score, from 0 to 1.  NULL and empty texts get that of a text
    without n-grams; rows are scored one by one."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return texts.map(lambda value: score(value, shared.value), na_action=None).astype("float64")

    return df.withColumn(into, scored(F.col(text)))


def held_out(key: str = "doc_id") -> F.Column:
    """A fifth of the documents, by id, that training never sees."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def train_on_folder(spark: SparkSession, sf_dir: str) -> Model:
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return train(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels.where(~held_out()))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score and prediction for every document, from labels of
    documents that are not held out."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scored = toxicity_scores(documents, train_on_folder(spark, sf_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(documents: DataFrame, model: Model) -> DataFrame:
    """Keep documents that score below one half.

    NULL and empty texts score as texts without n-grams do.  Each row is judged
    by its own text, whatever its id; a column named ``_toxicity`` is not kept."""
    return toxicity_scores(documents, model, into="_toxicity").where(F.col("_toxicity") < 0.5).drop("_toxicity")
