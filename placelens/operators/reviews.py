"""Review feed -> ``review`` and ``customer`` tables.

Reviews are shuffled once, by ``review_id`` (an MD5, so evenly spread even
when one place or one reviewer holds a large share of all rows).  The
survivor window keeps one row per id; Spark runs a partial top-1 before the
exchange, so repeated rows are dropped map-side.  Scoring then reuses that
partitioning: the lexicon aggregate and its join back are by ``review_id``
too and add no exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelens.functions.text import clean_review_text, review_id
from placelens.operators.places import drop_unkeyed
from placelens.schemas import SILVER_REVIEW_COLUMNS

REVIEW_KEYS = ["gmap_id", "user_id", "time"]


def keyed_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with non-NULL place, reviewer and time."""
    return drop_unkeyed(reviews, REVIEW_KEYS)


def review_time(millis: str = "time") -> Column:
    """Epoch milliseconds as a timestamp; NULL outside the years 1 to 9999."""
    return F.when(F.col(millis).between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(millis))


def with_review_id(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("review_id", review_id("gmap_id", "user_id", "time"))


def dedupe_reviews(reviews: DataFrame, *equals: Column) -> DataFrame:
    """One row per ``review_id`` (adds ``review_id`` and ``text_clean``).
    Survivor: has a reply if any row does, then the longest cleaned text,
    then the greatest by rating, name, text and reply (NULL lowest); rows
    that agree in all of these are taken in the order of ``equals``."""
    df = with_review_id(reviews).withColumn("text_clean", clean_review_text("text"))
    w = Window.partitionBy("review_id").orderBy(
        F.col("resp").isNotNull().desc(),
        F.length("text_clean").desc(),
        F.desc_nulls_last("rating"), F.desc_nulls_last("name"),
        F.desc_nulls_last("text"), F.desc_nulls_last("resp"), *equals)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def review_rows(reviews: DataFrame) -> DataFrame:
    """Keyed, deduplicated reviews in table shape, before scoring:
    ``review_id, business_id, customer_id, time, rating, text,
    has_response, response_latency_hrs``."""
    return shape_reviews(dedupe_reviews(keyed_reviews(reviews)))


def shape_reviews(d: DataFrame) -> DataFrame:
    """Deduplicated raw rows (with ``review_id`` and ``text_clean``) in
    table shape."""
    return d.select(
        "review_id",
        F.col("gmap_id").alias("business_id"),
        F.col("user_id").alias("customer_id"),
        review_time().alias("time"),
        "rating",
        F.col("text_clean").alias("text"),
        F.col("resp").isNotNull().alias("has_response"),
        ((F.col("resp.time") - F.col("time")) / F.lit(3_600_000.0)).alias("response_latency_hrs"))


def build_reviews(reviews: DataFrame, scorer) -> DataFrame:
    """Raw reviews -> silver ``review`` table, scored by ``scorer`` (see
    ``placelens.operators.sentiment.score_reviews``)."""
    from placelens.operators.sentiment import score_reviews
    return score_reviews(review_rows(reviews), scorer).select(*SILVER_REVIEW_COLUMNS)


def latest_names(reviews: DataFrame) -> DataFrame:
    """(customer_id, latest: struct of time and name): the latest keyed review
    of each reviewer, the greatest name among ties (NULL lowest)."""
    return merge_names(keyed_reviews(reviews).select(F.col("user_id").alias("customer_id"), F.struct("time", "name").alias("latest")))


def merge_names(names: DataFrame) -> DataFrame:
    """A plain aggregate: partial maxima are combined map-side, so a very
    active reviewer does not load one task."""
    return names.groupBy("customer_id").agg(F.max("latest").alias("latest"))


def customer_table(reviews: DataFrame) -> DataFrame:
    """One row per reviewer of a keyed review with the latest name, taken as is."""
    return latest_names(reviews).select("customer_id", F.col("latest.name").alias("name"))
