"""Passages that several documents share, by content-defined chunks.

A rolling gear hash over the last bytes decides where a text is cut, so equal
passages are cut alike wherever they stand, and an insertion only disturbs the
chunks around it.  Chunks with equal digests in different documents are
repeats; runs of them are the shared passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelens.llm.shingles import as_bytes, mixed, range_hashes
from placelens.llm.storage import keep

#: A passage of 50 words has some 300 bytes; the chunks at its ends differ,
#: so that a run of this many equal bytes stands for it.
MIN_BYTES = 100
_CUT_BITS = 5
_WINDOW = 16
_GEAR = (mixed(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def cuts(raw: np.ndarray) -> np.ndarray:
    """Where chunks end: after bytes whose rolling hash ends a chunk, unless
    one of the few bytes before does so too."""
    if len(raw) <= _WINDOW:
        return np.array([len(raw)])
    rolled, width = _GEAR[raw], 1
    while width < _WINDOW:
        rolled[width:] += rolled[:-width] << np.uint32(width)
        width *= 2
    ends = np.flatnonzero((rolled >> np.uint32(_WINDOW - _CUT_BITS)) % np.uint32(1 << _CUT_BITS) == 0) + 1
    ends = ends[(ends >= _WINDOW) & (ends < len(raw))]
    return np.append(ends[np.diff(ends, prepend=-_WINDOW) >= _WINDOW // 2], len(raw))


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parts = []
        for key, text in zip(batch["id"], batch["text"]):
            raw = np.frombuffer(as_bytes(text), np.uint8)
            if len(raw):
                ends = cuts(raw)
                starts = np.append(0, ends[:-1])
                parts.append((np.full(len(ends), key), starts, ends, range_hashes(raw, starts, ends).view(np.int64)))
        if parts:
            yield pd.DataFrame(dict(zip(("id", "start", "end", "digest"), map(np.concatenate, zip(*parts)))))


def shared_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", min_bytes: int = MIN_BYTES) -> DataFrame:
    """(key, start, end, first_id, kept): each passage that another document
    holds too, in bytes of the UTF-8 text.  A passage of at least ``min_bytes``
    comes in one part for each ``first_id``, the smallest key that holds the
    part's chunks, and ``kept`` marks the parts of that document.  So each text
    stays in one document when all parts that are not kept are removed.

    Keys are whole numbers; rows without one, and NULL or empty texts, have no
    passages.  Rows that repeat a key count as one document."""
    texts = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    chunks = keep(texts.mapInPandas(_chunks, "id long, start int, end int, digest long").where("end > start"))
    repeated = chunks.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    found = chunks.join(repeated, "digest").select("id", "start", "end", "first").distinct()
    # Chunks that follow each other without a gap form one passage, and those of them with one first document a part.
    order = Window.partitionBy("id").orderBy("start", "end")
    follows = F.col("start") == F.lag("end").over(order)
    count = lambda joined: F.sum(F.when(joined, 0).otherwise(1)).over(order)
    marked = found.withColumn("follows", follows).withColumn("same", F.col("follows") & (F.col("first") == F.lag("first").over(order)))
    parts = marked.withColumn("run", count(F.col("follows"))).withColumn("part", count(F.col("same"))).groupBy("id", "run", "part").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("first").alias("first_id"))
    whole = Window.partitionBy("id", "run")
    return parts.withColumn("bytes", F.max("end").over(whole) - F.min("start").over(whole)).where(F.col("bytes") >= min_bytes).select(
        F.col("id").alias(key), "start", "end", "first_id", (F.col("first_id") == F.col("id")).alias("kept"))


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every passage that a document shares with another one."""
    return shared_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
