"""The raw landing zone: cutting a feed into text files of bounded size,
and listing what has landed.

Cutting is a per-partition greedy packing: each task walks its own lines
(Arrow batches through ``mapInPandas``) and starts a new chunk whenever the
next line would push the current one over the target.  Chunk ids include
the task's partition index, so every chunk is written by exactly one task
and becomes exactly one file; no line is split and no global order is
needed.
"""

from __future__ import annotations

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024


def _packer(target_bytes: int):
    def pack(batches):
        part = TaskContext.get().partitionId()
        chunk, used = 0, 0
        for pdf in batches:
            ids = []
            for size in pdf["bytes"].tolist():
                if used > 0 and used + size > target_bytes:
                    chunk, used = chunk + 1, 0
                used += size
                ids.append(f"{part:05d}-{chunk:06d}")
            yield pd.DataFrame({"line": pdf["line"], "bytes": pdf["bytes"], "chunk": ids})
    return pack


def land_feed(lines: DataFrame, dst: str, target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Write the ``line`` column as text files of at most ``target_bytes``
    (UTF-8, one newline per line) under ``dst``; a single longer line gets
    a file of its own.  Returns one row per written file:
    ``file_name, line_count, bytes``."""
    sized = lines.select("line", (F.octet_length("line") + 1).cast("long").alias("bytes"))
    packed = sized.mapInPandas(_packer(target_bytes), "line string, bytes long, chunk string")
    packed.select("line", "chunk").write.mode("overwrite").partitionBy("chunk").text(dst)
    spark = lines.sparkSession
    return landed_files(spark, dst)


def landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Files under a landing folder with their line counts and sizes, read
    back from the files themselves."""
    raw = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        (F.octet_length("value") + 1).cast("long").alias("b"))
    return raw.groupBy("file_name").agg(F.count(F.lit(1)).alias("line_count"), F.sum("b").alias("bytes"))


def landing_manifest(lines: DataFrame) -> DataFrame:
    """One row per landed file name; a file landed twice counts only with
    the rows of its latest landing.  Bytes are UTF-8 plus one newline per
    line; blank lines count."""
    latest = lines.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    rows = lines.join(latest, ["file_name", "landed_at"], "left_semi")
    return (rows.groupBy("file_name", "landed_at")
            .agg(F.first("feed").alias("feed"), F.count(F.lit(1)).alias("line_count"),
                 F.sum(F.octet_length("line") + 1).cast("long").alias("bytes"))
            .select("file_name", "feed", "line_count", "bytes", "landed_at"))


def landing_manifest_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed files listed from storage: name, size on disk and line count."""
    raw = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_modification_time").alias("landed_at"))
    return raw.groupBy("file_name").agg(F.count(F.lit(1)).alias("line_count"),
                                        F.max("file_size").alias("bytes"),
                                        F.max("landed_at").alias("landed_at"))

