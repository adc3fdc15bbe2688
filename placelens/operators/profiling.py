"""Profiles of the raw feeds and the landing zone.

Raw-line profiles parse each line as VARIANT (``try_parse_json``) so that
lines a typed read would reject (a string inside ``hours``, a scalar MISC
value) are still seen.  One-row profiles are assembled from single-row
aggregates by a pivot, so no join and no driver round trip is needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placelens.functions.json import json_object
from placelens.functions.ranking import with_position
from placelens.functions.sizing import broadcast_if_small
from placelens.functions.text import CLOSED_MARKER, extract_city, is_blank, strip_ws
from placelens.sources.feeds import FEED_SCHEMAS, parse_feed_lines


def one_row(parts: list[DataFrame], names: list[str]) -> DataFrame:
    """Single-row aggregates (each with ``metric``, ``value``) as one row
    with a column per metric, in ``names`` order."""
    long = reduce(DataFrame.unionByName, parts)
    wide = long.groupBy().pivot("metric", names).agg(F.first("value"))
    return wide.select(*[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])


def _metric(df: DataFrame, name: str, value) -> DataFrame:
    return df.agg(value.cast("long").alias("value")).select(F.lit(name).alias("metric"), "value")


def profile_reviews(reviews: DataFrame) -> DataFrame:
    """Rows, distinct non-NULL reviewer ids and rows without a reviewer id."""
    return reviews.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("user_id").alias("distinct_reviewers"),
        F.count_if(F.col("user_id").isNull()).alias("rows_without_user"))


def profile_places(places: DataFrame) -> DataFrame:
    """Rows, distinct category entries as stored, distinct prices (NULL
    counts once if present) and closed rows."""
    base = places.agg(
        F.count(F.lit(1)).alias("total_rows"),
        (F.count_distinct("price") + F.max(F.col("price").isNull().cast("int"))).alias("distinct_prices"),
        F.count_if(F.coalesce(F.lower("state").contains(CLOSED_MARKER), F.lit(False))).alias("closed_rows"))
    base_long = base.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("metric"), F.col(c).cast("long").alias("value"))
        for c in ("total_rows", "distinct_prices", "closed_rows")])).alias("m")).select("m.*")
    cats = _metric(places.select(F.explode("category").alias("c")), "distinct_categories",
                   F.count_distinct("c"))
    return one_row([base_long, cats], ["total_rows", "distinct_categories", "distinct_prices", "closed_rows"])


def _json_objects(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_v", json_object(F.col("line"))).where(F.col("_v").isNotNull())


def nested_keys(lines: DataFrame) -> DataFrame:
    """Keys inside review photo objects (field 'pics') and place attribute
    sections (field 'MISC'), with the number of lines using each key."""
    objs = _json_objects(lines)
    pics = F.try_variant_get("_v", "$.pics", "array<variant>")
    pic_keys = F.flatten(F.transform(pics, lambda x: F.coalesce(
        F.json_object_keys(F.to_json(x)), F.array().cast("array<string>"))))
    misc_keys = F.json_object_keys(F.to_json(F.try_variant_get("_v", "$.MISC", "variant")))
    per_line = objs.select(
        "line_id",
        F.when(F.col("feed") == "review", F.array_distinct(pic_keys)).alias("pics"),
        F.when(F.col("feed") == "place", F.array_distinct(misc_keys)).alias("MISC"))
    longf = per_line.select("line_id", F.explode(F.array(
        F.struct(F.lit("pics").alias("field"), F.col("pics").alias("keys")),
        F.struct(F.lit("MISC").alias("field"), F.col("MISC").alias("keys")))).alias("f"))
    keys = longf.select("line_id", "f.field", F.explode("f.keys").alias("key"))
    return keys.groupBy("field", "key").agg(F.count(F.lit(1)).alias("lines"))


def irregular_hours(lines: DataFrame) -> DataFrame:
    """Place lines that are JSON objects, and those whose ``hours`` array
    holds an item that is not an array (string, number, object or null)."""
    objs = _json_objects(lines.where(F.col("feed") == "place"))
    hours = F.try_variant_get("_v", "$.hours", "array<variant>")
    odd = F.coalesce(F.exists(hours, lambda x: x.isNull() | ~F.schema_of_variant(x).startswith("ARRAY")),
                     F.lit(False))
    return objs.agg(F.count(F.lit(1)).alias("place_lines"), F.count_if(odd).alias("irregular_lines"))


def cities_from_addresses(places: DataFrame, state: str = "WA") -> DataFrame:
    """One row per place row with the city derived from its address."""
    return places.select("gmap_id", "address", extract_city("address", state).alias("city"))


def city_frequencies(cities: DataFrame, top: int = 5, rare_below: int = 3) -> DataFrame:
    """Places per derived city, ranked (ties by city), with top and rare
    flags and the number of distinct cities on every row."""
    counts = cities.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("places"))
    ranked = with_position(counts, [F.desc("places"), F.asc("city")], "rank")
    n_cities = ranked.agg(F.count(F.lit(1))).first()[0]  # one scalar
    return ranked.select("city", "places", "rank", (F.col("rank") <= top).alias("is_top"),
                         (F.col("places") < rare_below).alias("is_rare"),
                         F.lit(n_cities).cast("long").alias("cities"))


def attribute_catalog(places: DataFrame) -> DataFrame:
    """Per attribute section: sorted distinct stripped non-empty values and
    their number.  Distinct (section, value) pairs are found by a shuffle
    aggregate before any list is built."""
    entries = places.select(F.explode("misc").alias("section", "vals"))
    values = entries.select("section", F.explode("vals").alias("v")).select(
        "section", strip_ws("v").alias("v")).where(F.col("v").isNotNull() & (F.col("v") != ""))
    pairs = values.distinct()
    lists = pairs.groupBy("section").agg(F.array_sort(F.collect_list("v")).alias("attribute_values"))
    found = F.coalesce("attribute_values", F.array().cast("array<string>"))
    return (entries.select("section").distinct().join(lists, "section", "left")
            .select("section", found.alias("attribute_values"), F.size(found).cast("long").alias("value_count")))


def category_frequencies(places: DataFrame) -> DataFrame:
    """Occurrences of each stripped non-empty category over all rows, ranked
    most common first (ties by category), with the overall total."""
    cats = places.select(F.explode("category").alias("c")).select(strip_ws("c").alias("category")).where(
        F.col("category").isNotNull() & (F.col("category") != ""))
    counts = cats.groupBy("category").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = with_position(counts, [F.desc("occurrences"), F.asc("category")], "rank")
    total = ranked.agg(F.sum("occurrences")).first()[0] or 0  # one scalar
    return ranked.select("category", "occurrences", "rank",
                         F.lit(total).cast("long").alias("total_occurrences"))


def landing_reconcile(lines: DataFrame) -> DataFrame:
    """Per landing (file and time): lines, valid, malformed and blank."""
    parsed = parse_feed_lines(lines)
    return parsed.groupBy("file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_valid")).alias("valid_lines"),
        F.count_if(~F.col("is_valid")).alias("malformed_lines"),
        F.count_if(F.col("is_blank")).alias("blank_lines"))


def late_reviews(lines: DataFrame) -> DataFrame:
    """Reviews that landed after their month had closed, by review month:
    count, distinct places and the largest delay in whole days.  Each review
    id counts once, at its earliest landing."""
    from pyspark.sql import Window

    from placelens.functions.text import review_id
    from placelens.sources.feeds import valid_reviews
    rows = valid_reviews(parse_feed_lines(lines.where(F.col("feed") == "review")))
    keyed = rows.where(F.col("gmap_id").isNotNull() & F.col("user_id").isNotNull() & F.col("time").isNotNull())
    keyed = keyed.withColumn("review_id", review_id())
    w = Window.partitionBy("review_id").orderBy(F.asc("landed_at"), F.asc("line_id"))
    first = keyed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    ts = F.timestamp_millis("time")
    late = first.where(F.trunc(ts, "month") < F.trunc("landed_at", "month"))
    delay = F.floor((F.unix_micros(F.col("landed_at").cast("timestamp")) - F.col("time") * 1000) / 86_400_000_000)
    return (late.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
            .agg(F.count(F.lit(1)).alias("late_reviews"), F.count_distinct("gmap_id").alias("businesses"),
                 F.max(delay).cast("long").alias("max_delay_days")))


def _is_empty(value: Column, dtype: T.DataType) -> Column:
    """Text without anything but white space, or a list or object that holds nothing."""
    if isinstance(dtype, T.StringType):
        return is_blank(value)
    if isinstance(dtype, T.ArrayType):
        return F.size(value) == 0
    if isinstance(dtype, T.MapType):
        return ~F.exists(F.map_values(value), lambda v: v.isNotNull())
    if isinstance(dtype, T.StructType):
        return F.coalesce(*[value[f.name].cast("string") for f in dtype.fields]).isNull()
    return F.lit(False)


def _digest(value: Column, dtype: T.DataType) -> Column:
    """Equal for equal values: numbers by value, objects in any order of members."""
    if isinstance(dtype, T.MapType):
        value = F.array_sort(F.map_entries(F.map_filter(value, lambda _, v: v.isNotNull())))
    elif isinstance(dtype, T.DoubleType):
        value = value + F.lit(0.0)  # -0.0 becomes 0.0
    return F.unhex(F.md5(F.to_json(F.struct(value.alias("value")))))


def feed_profile(lines: DataFrame) -> DataFrame:
    """(feed, field, valid_lines, missing, empty, distinct_values) for each declared
    field of both feeds, over the valid lines.  Of a file that landed more than
    once, only the last landing counts.

    Values leave their task as digests and already counted, so neither long texts
    nor a value that most lines share are a burden."""
    last = lines.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    parsed = parse_feed_lines(lines.join(broadcast_if_small(last), ["file_name", "landed_at"], "left_semi")).where("is_valid")

    def fields(feed: str) -> Column:
        found = []
        for f in FEED_SCHEMAS[feed].fields:
            value = F.col(feed)[f.name]
            state = F.when(value.isNull(), "missing").when(_is_empty(value, f.dataType), "empty").otherwise("filled")
            found.append(F.struct(F.lit(f.name).alias("field"), state.alias("state"),
                                  F.when(state == "filled", _digest(value, f.dataType)).alias("value")))
        return F.when(F.col("feed") == feed, F.array(*found))

    each = parsed.select("feed", F.inline(F.coalesce(*[fields(feed) for feed in FEED_SCHEMAS])))
    values = each.groupBy("feed", "field", "state", "value").agg(F.count(F.lit(1)).alias("lines"))
    having = lambda state: F.sum(F.when(F.col("state") == state, F.col("lines")).otherwise(0))
    measures = {"valid_lines": F.sum("lines"), "missing": having("missing"), "empty": having("empty"), "distinct_values": F.count("value")}
    counted = values.groupBy("feed", "field").agg(*[m.alias(name) for name, m in measures.items()])
    declared = lines.sparkSession.createDataFrame([(feed, f.name) for feed, schema in FEED_SCHEMAS.items() for f in schema.fields], "feed string, field string")
    return declared.join(F.broadcast(counted), ["feed", "field"], "left").select(
        "feed", "field", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in measures])
