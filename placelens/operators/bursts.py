"""Series of bad reviews that a business collects within a short time.

Time is cut into cells as long as the largest gap allowed within a series, so all
bad reviews in one cell belong together.  A cell needs only its first and last time
and its count: these add up before any shuffle, and a business with very many bad
reviews has no more cells than the years it exists allow.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIECES = "business_id string, first_time timestamp, last_time timestamp, bad_reviews bigint"


def burst_pieces(review: DataFrame, gap: timedelta, *parts: str) -> DataFrame:
    """Bad reviews (1 or 2 stars) per business and cell, and per value of
    ``parts`` if these keep the order of time: the columns of ``PIECES`` and ``parts``."""
    cell = F.floor(F.unix_micros("time") / (gap // timedelta(microseconds=1)))
    bad = review.where(F.col("rating").isin(1, 2) & F.col("time").isNotNull())
    return bad.groupBy("business_id", *parts, cell.alias("cell")).agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time"), F.count(F.lit(1)).alias("bad_reviews")).drop("cell")


def bursts(pieces: DataFrame, gap: timedelta, min_reviews: int) -> DataFrame:
    """One row for each longest series of at least ``min_reviews`` bad reviews in
    which each comes at most ``gap`` after the one before: the columns of ``PIECES``."""
    in_time = Window.partitionBy("business_id").orderBy("first_time")
    pause = F.unix_micros("first_time") - F.unix_micros(F.lag("last_time").over(in_time))
    begins = F.coalesce(pause > gap // timedelta(microseconds=1), F.lit(True)).cast("int")
    series = pieces.withColumn("begins", begins).withColumn("series", F.sum("begins").over(in_time))
    return series.groupBy("business_id", "series").agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"), F.sum("bad_reviews").alias("bad_reviews")
    ).where(F.col("bad_reviews") >= min_reviews).drop("series")
