"""Data-quality jobs: the constraints a relational serving store would
enforce on write, checked on Spark before the gold tables are written.

Checks aggregate before they join: key and orphan checks count rows per key
first (partial aggregation absorbs hot keys), then compare the much smaller
per-key results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placelens.functions.sizing import broadcast_if_small
from placelens.schemas import GOLD_BUSINESS_DEFAULTS, GOLD_BUSINESS_TYPES, GOLD_REVIEW_TYPES

RATING_MIN, RATING_MAX = 1, 5
CITY_MAX_CHARS = 100
LABEL_MAX_CHARS = 50


def fits(c: Column, dtype: T.DecimalType) -> Column:
    """True when a non-NULL value survives half-up rounding into ``dtype``."""
    return c.isNull() | c.try_cast(dtype).isNotNull()


def rating_in_range(rating: Column) -> Column:
    """NULL passes; otherwise 1 to 5."""
    return rating.isNull() | rating.between(RATING_MIN, RATING_MAX)


def conform(df: DataFrame, types: dict, defaults: dict | None = None) -> DataFrame:
    """Cast columns to their gold types (decimals round half up; a value that
    does not fit becomes NULL) and add absent columns with their defaults.
    NULL values in present columns stay NULL."""
    out = df
    for name, dtype in types.items():
        if name in out.columns:
            out = out.withColumn(name, F.col(name).try_cast(dtype))
    for name, (value, dtype) in (defaults or {}).items():
        if name not in out.columns:
            out = out.withColumn(name, F.lit(value).cast(dtype))
    return out


def conform_business(business: DataFrame) -> DataFrame:
    from placelens.schemas import BUSINESS_COLUMNS
    return conform(business, GOLD_BUSINESS_TYPES, GOLD_BUSINESS_DEFAULTS).select(*BUSINESS_COLUMNS)


def _row_rules() -> dict[str, Column]:
    """Gold rules that a review row breaks by itself."""
    return {
        "rating_range": ~rating_in_range(F.col("rating")),
        "latency_size": ~fits(F.col("response_latency_hrs"), GOLD_REVIEW_TYPES["response_latency_hrs"]),
        "time_range": F.col("time").isNull(),
    }


def row_accepted() -> Column:
    """The row breaks no rule by itself; its business may still be unknown."""
    return ~F.coalesce(reduce(Column.__or__, _row_rules().values()), F.lit(False))


def route_reviews(review: DataFrame, business: DataFrame) -> DataFrame:
    """Silver reviews with ``reasons``: the sorted names of broken rules
    ('latency_size', 'orphan_business', 'rating_range', 'time_range'); empty for rows
    accepted into gold.  Scores need no rule here: every scorer yields
    values in [0, 1], which always fit the gold decimal (``row_violations``
    still checks it), and leaving them out lets plans that do not read
    scores skip scoring altogether.

    The known-place test is a left join on ``business_id``; AQE splits the
    partition of a very popular place or broadcasts the ids when small."""
    known = business.select("business_id").distinct().withColumn("_known", F.lit(True))
    return _with_reasons(review.join(known, "business_id", "left"), F.col("_known").isNull()).drop("_known")


def _with_reasons(review: DataFrame, orphan: Column) -> DataFrame:
    return review.withColumn("reasons", F.array_sort(F.array_compact(F.array(
        F.when(orphan, F.lit("orphan_business")), *(F.when(broken, F.lit(name)) for name, broken in _row_rules().items())))))


def unknown_businesses(review: DataFrame, business: DataFrame) -> DataFrame:
    """The businesses of ``review`` that are not in ``business``, each once."""
    return review.select("business_id").distinct().join(business.select("business_id"), "business_id", "left_anti")


def route_by_unknown(review: DataFrame, unknown: DataFrame) -> DataFrame:
    """As ``route_reviews``, from the written result of ``unknown_businesses``.  These are
    few beside the known ones, so reviews can be routed anew wherever they are read,
    and need not be shuffled or written for it."""
    marked = broadcast_if_small(unknown.withColumn("_unknown", F.lit(True)))
    orphan = F.col("_unknown").isNotNull() | F.col("business_id").isNull()
    return _with_reasons(review.join(marked, "business_id", "left"), orphan).drop("_unknown")


def accepted_reviews(routed: DataFrame) -> DataFrame:
    return routed.where(F.size("reasons") == 0).drop("reasons")


def rejected_reviews(routed: DataFrame) -> DataFrame:
    return routed.where(F.size("reasons") > 0).select("review_id", "business_id", "rating", "reasons")


def conform_review(accepted: DataFrame) -> DataFrame:
    """Gold review rows: decimals rounded half up, plus calendar columns."""
    from placelens.operators.rollups import with_calendar
    from placelens.schemas import GOLD_REVIEW_COLUMNS
    typed = conform(accepted, GOLD_REVIEW_TYPES)
    return with_calendar(typed).select(*GOLD_REVIEW_COLUMNS)


def _rules(*pairs) -> Column:
    return F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs])))


def row_violations(business: DataFrame, review: DataFrame) -> DataFrame:
    """Rows that would break the gold tables' NOT NULL, range, length or
    decimal-size rules: ``table_name, row_key, rules`` (sorted names)."""
    b_rules = _rules(
        ("city_length", F.length("city") > CITY_MAX_CHARS),
        ("latitude_size", ~fits(F.col("latitude"), GOLD_BUSINESS_TYPES["latitude"])),
        ("longitude_size", ~fits(F.col("longitude"), GOLD_BUSINESS_TYPES["longitude"])),
        ("avg_rating_size", ~fits(F.col("avg_rating"), GOLD_BUSINESS_TYPES["avg_rating"])))
    r_rules = _rules(
        ("business_id_null", F.col("business_id").isNull()),
        ("customer_id_null", F.col("customer_id").isNull()),
        ("rating_range", ~rating_in_range(F.col("rating"))),
        ("label_length", F.length("sentiment_label") > LABEL_MAX_CHARS),
        ("score_size", ~fits(F.col("sentiment_score"), GOLD_REVIEW_TYPES["sentiment_score"])),
        ("latency_size", ~fits(F.col("response_latency_hrs"), GOLD_REVIEW_TYPES["response_latency_hrs"])))
    b = business.select(F.lit("business").alias("table_name"), F.col("business_id").alias("row_key"),
                        b_rules.alias("rules"))
    r = review.select(F.lit("review").alias("table_name"), F.col("review_id").alias("row_key"),
                      r_rules.alias("rules"))
    return b.unionByName(r).where(F.size("rules") > 0)


def key_violations(df: DataFrame, keys: list[Column], table_name: str) -> DataFrame:
    """Key values with a NULL part or seen in more than one row:
    ``table_name, key_parts, row_count, has_null``."""
    parts = F.array(*[k.cast("string") for k in keys])
    counted = df.groupBy(parts.alias("key_parts")).agg(F.count(F.lit(1)).alias("row_count"))
    has_null = F.exists("key_parts", lambda x: x.isNull())
    return (counted.withColumn("has_null", has_null)
            .where(F.col("has_null") | (F.col("row_count") > 1))
            .select(F.lit(table_name).alias("table_name"), "key_parts", "row_count", "has_null"))


def feed_key_violations(places: DataFrame, reviews: DataFrame) -> DataFrame:
    """Key violations of both raw feeds: places by gmap_id, reviews by
    (gmap_id, user_id, time as text)."""
    p = key_violations(places, [F.col("gmap_id")], "places")
    r = key_violations(reviews, [F.col("gmap_id"), F.col("user_id"), F.col("time")], "reviews")
    return p.unionByName(r)


def orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None,
            count_name: str = "rows") -> DataFrame:
    """Child key values with no parent row, with their child row counts.
    Counts per key first, so only one row per key reaches the anti join."""
    counts = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    pk = parent_key or key
    parents = parent.where(F.col(pk).isNotNull()).select(F.col(pk).alias(key)).distinct()
    return counts.join(parents, key, "left_anti")


def reference_check(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """One row: child_rows, orphan_rows (whose value of ``column`` is no ``key``
    of the parent; NULL is no orphan) and orphan_keys, the distinct such values.
    Rows are counted per value first, so a frequent value is joined once."""
    values = child.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(key).alias("value")).distinct().withColumn("known", F.lit(True))
    orphan = F.col("value").isNotNull() & F.col("known").isNull()
    total = lambda n: F.coalesce(F.sum(n), F.lit(0))
    return values.join(keys, "value", "left").agg(
        total("n").alias("child_rows"), total(F.when(orphan, F.col("n"))).alias("orphan_rows"), F.count_if(orphan).alias("orphan_keys"))
