"""Cut a corpus into shards that fit a byte limit, by extendible hashing.

Rows hash to 64 bits, and a shard holds the rows whose hashes begin with its
bits.  A shard over the limit splits on one more bit; all others stay as they
are.  A corpus that grows by some rows therefore moves few of them.  Sizes are
summed by hash prefix, so the texts themselves never move.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.llm.storage import keep

MAX_SHARD_BYTES = 64 * 1024 * 1024
#: Bits looked at beyond those that shards of equal size would need.
_STEP = 3
#: Depths summed from the same prefixes.
_TOGETHER = 4


def _prefix(bits: F.Column, depth: F.Column) -> F.Column:
    """The first ``depth`` of 64 bits."""
    return F.when(depth == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftrightunsigned", bits, (64 - depth).cast("int")))


def _summed(cells: DataFrame, *keys: str) -> DataFrame:
    return cells.groupBy(*keys).agg(
        F.sum("bytes").alias("bytes"), F.sum("n_rows").alias("n_rows"), F.min("first").alias("first"), F.max("last").alias("last"))


def _shorter(prefix: str, bits: F.Column) -> F.Column:
    return F.call_function("shiftrightunsigned", F.col(prefix), bits)


def _directory(rows: DataFrame, low: int, high: int, max_bytes: int) -> DataFrame:
    """All prefixes of ``low`` to ``high`` bits with their sizes; ``fits``
    also where a single hash cannot be split.  A few depths at a time are
    summed from the longest prefixes among them, never from the rows."""
    cells = keep(_summed(rows.select(
        _prefix(F.col("bits"), F.lit(high)).alias("prefix"), "bytes", F.lit(1).alias("n_rows"), F.col("bits").alias("first"), F.col("bits").alias("last")), "prefix"))
    levels = None
    while True:
        top = max(low, high - _TOGETHER + 1)
        shorter = cells.withColumn("cut", F.explode(F.sequence(F.lit(0), F.lit(high - top)))).withColumn("prefix", _shorter("prefix", F.col("cut")))
        level = _summed(shorter, "cut", "prefix").withColumn("depth", F.lit(high) - F.col("cut")).drop("cut")
        levels = level if levels is None else levels.unionByName(level)
        if top == low:
            return levels.withColumn("fits", (F.col("bytes") <= max_bytes) | (F.col("first") == F.col("last")))
        cells = _summed(cells.withColumn("prefix", _shorter("prefix", F.lit(high - top + 1))), "prefix")
        high = top - 1


def shard_directory(rows: DataFrame, max_bytes: int) -> DataFrame:
    """(depth, prefix, bytes, n_rows) of each shard for rows of (bits, bytes)."""
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    low, high = 0, min(60, max(0, math.ceil(math.log2(max(total / max_bytes, 1)))) + _STEP)
    shards = None
    while True:
        level = keep(_directory(rows, low, high, max_bytes))
        split = level.where("NOT fits").select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        parent = _shorter("prefix", F.lit(1)).alias("parent")
        below = level.where("fits").withColumn("parent", parent).join(split, ["depth", "parent"], "left_semi")
        found = below.unionByName(level.where("fits AND depth = 0").withColumn("parent", parent)).drop("parent")
        shards = found if shards is None else shards.unionByName(found)
        large = level.where((F.col("depth") == high) & ~F.col("fits")).select(F.col("prefix").alias("cell"))
        if high == 64 or large.isEmpty():
            return shards.select("depth", "prefix", "bytes", "n_rows")
        rows = keep(rows.withColumn("cell", _prefix(F.col("bits"), F.lit(high))).join(large, "cell", "left_semi").drop("cell"))
        low, high = high, min(64, high + _STEP)


def assign_shards(df: DataFrame, key: str = "doc_id", text: str = "text", max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """(key, shard, shard_bytes, shard_rows): a shard is named by its bits, the
    only one of a small corpus ``all``.

    Size is that of the UTF-8 text; NULL counts nothing.  Key and text are
    hashed together, so rows with a NULL or repeated key still spread.  Rows
    equal in both share a shard; it exceeds the limit only when they alone
    do, or a single text does."""
    rows = df.select(F.col(key), F.xxhash64(key, text).alias("bits"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes"))
    rows = keep(rows)
    shards = keep(shard_directory(rows.select("bits", "bytes"), max_bytes))
    depths = [d for d, in shards.select("depth").distinct().collect()]
    if not depths:
        depths = [0]
    placed = rows.withColumn("depth", F.explode(F.array(*map(F.lit, depths)))).withColumn("prefix", _prefix(F.col("bits"), F.col("depth")))
    name = F.when(F.col("depth") == 0, F.lit("all")).otherwise(F.substring(F.lpad(F.bin("prefix"), 64, "0"), F.lit(65) - F.col("depth"), F.col("depth")))
    return placed.drop("bytes").join(shards, ["depth", "prefix"]).select(
        F.col(key), name.alias("shard"), F.col("bytes").alias("shard_bytes"), F.col("n_rows").alias("shard_rows"))


def write_shards(df: DataFrame, path: str, key: str = "doc_id", text: str = "text", max_bytes: int = MAX_SHARD_BYTES) -> None:
    """Write ``df``, whose keys are unique, as Parquet with one folder per shard."""
    shards = assign_shards(df, key, text, max_bytes).select(key, "shard")
    df.join(shards, key).repartition("shard").write.mode("errorifexists").partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
