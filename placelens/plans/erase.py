"""Erasing reviewers who ask for it, from the raw feeds to the rollups.

Works on the tables of ``placelens.plans.increment``.  Only the partitions that
hold reviews of the erased are rewritten, and only their rollups are restated.  The
raw review rows, which tell what there is to erase, go last: a run that stopped
half-way is completed by running it again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.plans import upsert as UP
from placelens.plans.increment import refresh_gold
from placelens.sources.tables import read_table, write_table


def _named_in(line: str, ids: list[str]) -> Column:
    """The ids that stand in the line between two double quotes."""
    pieces = F.split(line, '"', -1)
    inner = F.slice(pieces, 2, F.greatest(F.size(pieces) - 2, F.lit(0)))
    return F.array_distinct(F.filter(inner, lambda piece: piece.isin(ids)))


def erase_customers(spark: SparkSession, root: str, customer_ids: list[str | None], reviews: DataFrame, lines: DataFrame,
                    kept: str, zips: DataFrame, category_map: DataFrame) -> DataFrame:
    """Erase the listed reviewers; NULL, empty and repeated ids are ignored.

    The gold tables under ``root`` then equal a full rebuild without their reviews.
    What remains of the raw ``reviews`` and landed ``lines`` is written to ``kept``,
    a folder that neither is read from.  A line goes if it holds an id in double quotes,
    malformed or not, also in the quarantine; ids that hold a double quote themselves are not found there.

    Returns (customer_id, outcome, raw_rows, landed_lines, gold_reviews, businesses)
    with outcome 'erased' or 'absent'."""
    ids = sorted({i for i in customer_ids if i})
    held = lambda name: read_table(spark, os.path.join(root, name))
    is_listed = lambda column: F.coalesce(F.col(column).isin(ids), F.lit(False))
    count = F.count(F.lit(1))

    named = lines.withColumn("_named", F.coalesce(_named_in("line", ids), F.array().cast("array<string>")))
    found = [
        reviews.where(is_listed("user_id")).groupBy(F.col("user_id").alias("customer_id")).agg(count.alias("raw_rows")),
        named.select(F.explode("_named").alias("customer_id")).groupBy("customer_id").agg(count.alias("landed_lines")),
        held("gold/review").where(is_listed("customer_id")).groupBy("customer_id").agg(
            count.alias("gold_reviews"), F.count_distinct("business_id").alias("businesses"))]
    report = spark.createDataFrame([(i,) for i in ids], "customer_id string")
    for part in found:
        report = report.join(part, "customer_id", "left")
    counts = ["raw_rows", "landed_lines", "gold_reviews", "businesses"]
    report = report.fillna(0, counts).withColumn("outcome", F.when(F.greatest(*counts) > 0, "erased").otherwise("absent")).select(
        "customer_id", "outcome", *counts).checkpoint(eager=True)

    write_table(reviews.where(~is_listed("user_id")), os.path.join(kept, "reviews.parquet"))
    write_table(named.where(F.size("_named") == 0).drop("_named"), os.path.join(kept, "feed_lines.parquet"))

    parts = held("review_state").where(is_listed("user_id")).select(*UP.PART_KEYS).distinct().checkpoint(eager=True)
    touched = UP.in_parts(parts)
    staging = UP.Staging(spark)
    try:
        names = staging.stage(held("customer_state").where(~is_listed("customer_id")), "customer-state")
        write_table(names, os.path.join(root, "customer_state"))
        if UP.table_exists(spark, os.path.join(root, "quarantine")):
            clean = staging.stage(held("quarantine").where(F.size(_named_in("line", ids)) <= 0), "quarantine")
            write_table(clean, os.path.join(root, "quarantine"))
        silver = held("review").where(touched & ~is_listed("customer_id"))
        UP.replace_parts(spark, silver, os.path.join(root, "review"), parts, ["business_id", "time"], grouped=True)
        no_places = spark.createDataFrame([], "gmap_id string")
        refresh_gold(spark, root, zips, category_map, no_places, parts)
        state = held("review_state").where(touched & ~is_listed("user_id"))
        UP.replace_parts(spark, state, os.path.join(root, "review_state"), parts, grouped=True)
    finally:
        staging.clear()
    return report
