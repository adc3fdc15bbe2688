"""Prepare a document corpus for training: drop toxic documents, near copies
and documents with benchmark questions, mask secrets, and encode the rest.

NULL and empty texts are never copies or leaks, and get no tokens.  Rows without an id are
judged by their text, except that they are not searched for benchmark questions.
An empty table stays empty; extra columns are carried up to the last stage.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import functools
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.llm.bpe import encode_texts
from placelens.llm.decontaminate import drop_leaks
from placelens.llm.minhash import drop_near_duplicates
from placelens.llm.secrets import mask_secrets
from placelens.llm.storage import keep
from placelens.llm.toxicity import drop_toxic, train_on_folder


def small_batches(stage):
    """Python workers hold a batch of rows several times over while they work
    on it, so the stages send them small ones."""
    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        return stage(spark, docs, sf_dir)
    return run


@small_batches
def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the folder's labels, accepts."""
    return drop_toxic(docs, train_on_folder(spark, sf_dir))


@small_batches
def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


@small_batches
def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no question of the folder's benchmark."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


@small_batches
def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and lengths counted anew."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


@small_batches
def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document.  Executors still hold what earlier stages
    needed, so the tokenizer remembers less than it might."""
    return encode_texts(docs.select("doc_id", "text", "lang", "source"), max_pieces=50_000, max_states=60_000).select("doc_id", "lang", "source", "encoded.ids", "encoded.n_tokens")


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_copies),
    ("benchmark questions", without_leaks),
    ("secrets", without_secrets),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
