"""Find businesses by what their reviews say.

The reviews are read once, into an index: how often each business's reviews hold
each word, and how many words they have together.  Searches read only the parts
of the index that may hold their words.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelens.sources.tables import read_table, write_table

#: Folders that the index is split into by word; a search opens one for each word.
PARTS = 64
# BM25: how soon repeats of a word stop counting, and how much long documents pay.
K1, B = 1.2, 0.75


def _words(text: str) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), F.lower)


def _part(word: str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(PARTS)).cast("int")


def word_counts(review: DataFrame) -> DataFrame:
    """(business_id, word, times) over all reviews of each business."""
    return review.select("business_id", F.explode(_words("text")).alias("word")).groupBy("business_id", "word").agg(
        F.count(F.lit(1)).alias("times"))


def write_index(counts: DataFrame, root: str) -> None:
    """Write the index of ``word_counts`` under ``root``, replacing an earlier one."""
    words = os.path.join(root, "words")
    write_table(counts.withColumn("part", _part("word")), words, partition_by=["part"], sort_within=["word"])
    sizes = read_table(counts.sparkSession, words).groupBy("business_id").agg(F.sum("times").alias("words"))
    write_table(sizes, os.path.join(root, "businesses"))


def search_reviews(spark: SparkSession, root: str, queries: list[str], k: int = 20) -> DataFrame:
    """(query, rank, business_id, score): per distinct query the ``k`` businesses
    whose reviews match it best by BM25, over the index under ``root``.

    A business needs only one of the words.  Case, punctuation, order and repeats
    in a query make no difference; a query without words finds nothing."""
    asked = spark.createDataFrame([(q,) for q in queries], "query string").distinct().select(
        "query", F.explode(F.array_distinct(_words("query"))).alias("word")).withColumn("part", _part("word"))
    terms = asked.collect()  # as many as the caller's queries have words
    found = read_table(spark, os.path.join(root, "words")).where(
        F.col("part").isin({t.part for t in terms}) & F.col("word").isin({t.word for t in terms}))
    sizes = read_table(spark, os.path.join(root, "businesses"))
    documents, mean = sizes.agg(F.count(F.lit(1)), F.avg("words")).first()

    # One row for each word asked for, so both are small.
    holders = found.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    weighted = F.broadcast(spark.createDataFrame([(t.query, t.word) for t in terms], "query string, word string").join(F.broadcast(holders), "word"))
    rarity = F.log(1 + (documents - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    often = F.col("times") * (K1 + 1) / (F.col("times") + K1 * (1 - B + B * F.col("words") / F.lit(mean or 1.0)))
    scored = found.drop("part").join(weighted, "word").join(sizes, "business_id").groupBy("query", "business_id").agg(
        F.sum(rarity * often).alias("score"))
    best = Window.partitionBy("query").orderBy(F.desc(F.round("score", 9)), "business_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query", "rank", "business_id", "score")
