"""Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan one Parquet table (file or folder)."""
    return spark.read.parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan the table ``name`` of a folder of tables."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None, replace: bool = True, grouped: bool = False) -> None:
    """Overwrite a Parquet table (or, without ``replace``, only the partitions
    that ``df`` has rows for), optionally partitioned and with rows sorted
    inside each file (so row-group statistics can skip data on lookups).

    Partitioned writes carry a ``rebalance`` hint on the partition columns:
    AQE groups rows by those columns, then splits partitions that are too
    large and merges ones that are too small by their actual size, so a busy
    month is written by many tasks and a quiet one by one.  Rows that come from a table
    with the same or finer partitions are ``grouped`` already: each of its files
    gives one file at most, and nothing is shuffled."""
    if partition_by and not grouped:
        df = df.hint("rebalance", *partition_by)
    if sort_within:
        # The writer groups rows by partition columns; sort by them first so
        # the requested order survives inside each file.
        df = df.sortWithinPartitions(*(list(partition_by or []) + list(sort_within)))
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static" if replace else "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_report(df: DataFrame, path: str) -> None:
    """Save a profile or other small result as JSON lines (overwrites)."""
    df.write.mode("overwrite").json(path)
