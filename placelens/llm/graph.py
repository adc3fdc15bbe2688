"""Connected components of a graph whose links do not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.config import checkpoint_root


def _to_smallest(links: DataFrame, upward: bool) -> DataFrame:
    """Link neighbours of each node to the smallest among them and the node:
    its larger neighbours (``upward``), or its smaller ones and itself."""
    if upward:
        around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
    if upward:
        moved = around.where(F.col("b") > F.col("a")).join(smallest, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))
    else:
        moved = around.join(smallest, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).union(
            smallest.select("a", F.col("to").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); the
    component is its smallest node.

    Alternates between linking larger and smaller neighbours to the smallest
    known node until only stars are left, which takes a number of steps that
    grows with the logarithm of the component sizes."""
    checkpoint_root(links.sparkSession)
    links = links.where(F.col("a") != F.col("b")).select("a", "b").distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
        links = _to_smallest(_to_smallest(links, upward=True), upward=False).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
