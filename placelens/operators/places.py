"""Place feed -> ``business`` and ``category`` tables.

Plan shape: the feed is shuffled once by ``gmap_id`` for the survivor
window and once for the group aggregate; both results stay hash-partitioned
by the key, so their join needs no further exchange.  The ZIP directory and
the category mapping are lookup tables joined by a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelens.functions.sizing import broadcast_if_small
from placelens.functions.text import CLOSED_MARKER, encode_hours, extract_zip, is_blank, strip_ws
from placelens.schemas import BUSINESS_COLUMNS, GROUPS, UNCATEGORIZED


def drop_unkeyed(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key columns are all non-NULL (empty strings pass)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def _desc_lowest_null(c):
    # Descending with NULLs last: NULL ranks lowest.
    return F.desc_nulls_last(c)


def dedupe_places(places: DataFrame) -> DataFrame:
    """One row per ``gmap_id``: most ``num_of_reviews``, then the greatest by
    the remaining columns in feed order (NULL lowest)."""
    order = [_desc_lowest_null("num_of_reviews")]
    for c in ["name", "description", "address", "city", "latitude", "longitude",
              "category", "avg_rating", "price", "hours"]:
        order.append(_desc_lowest_null(c))
    order.append(_desc_lowest_null(F.map_entries("misc")))
    order += [_desc_lowest_null("state"), _desc_lowest_null("url")]
    w = Window.partitionBy("gmap_id").orderBy(*order)
    return (places.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def flag_closed(state_col="state"):
    """True when the status text contains 'permanently closed' in any case;
    NULL gives false."""
    return F.coalesce(F.lower(F.col(state_col)).contains(CLOSED_MARKER), F.lit(False))


def zip_lookup(zips: DataFrame) -> DataFrame:
    """ZIP directory as (zip, county, city), lower-cased, one row per ZIP."""
    return (zips.where(F.col("zip").isNotNull())
            .groupBy("zip")
            .agg(F.max(F.lower("county")).alias("county"), F.max(F.lower("city")).alias("city")))


def locate(places: DataFrame, zips: DataFrame, address_col: str = "address") -> DataFrame:
    """Adds ``zip``, ``county`` and ``city`` (lower-cased directory values);
    a missing or unknown ZIP gives NULLs.  Replaces the feed's own city."""
    lookup = broadcast_if_small(zip_lookup(zips))
    with_zip = places.drop("city", "county").withColumn("zip", extract_zip(address_col))
    return with_zip.join(lookup, "zip", "left")


def price_levels(places: DataFrame, zips: DataFrame) -> DataFrame:
    """(business_id, price_level, county) per place key.  A price that is not
    one to four dollar signs gives a NULL level."""
    price = strip_ws("price")
    return locate(dedupe_places(drop_unkeyed(places, ["gmap_id"])), zips).select(
        F.col("gmap_id").alias("business_id"), F.when(price.rlike(r"^[$]{1,4}$"), price).alias("price_level"), "county")


def mapping_pairs(category_map: DataFrame) -> DataFrame:
    """Distinct (original_category, assigned_group) pairs with both parts
    non-NULL and not blank; values kept exactly as stored."""
    return (category_map
            .where(~is_blank("original_category") & ~is_blank("assigned_group"))
            .select("original_category", "assigned_group")
            .distinct())


def category_entries(places: DataFrame, key: str = "gmap_id") -> DataFrame:
    """One row per (place, category entry) over all raw rows; a NULL list
    counts as ['Uncategorized'] and an empty list gives no rows."""
    cats = F.coalesce(F.col("category"), F.array(F.lit(UNCATEGORIZED)))
    return places.select(F.col(key).alias("business_id"), F.explode(cats).alias("category_entry"))


def place_groups(entries: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per business with entries: the ten group flags and ``new_category``,
    its sorted distinct mapped groups joined by ', ' ('' if none maps).
    Entries match mapping categories exactly; a category under two groups
    sets both."""
    lookup = broadcast_if_small(pairs)
    mapped = entries.join(lookup, entries["category_entry"] == lookup["original_category"], "left")
    group = F.col("assigned_group")
    aggs = [F.bool_or(F.coalesce(group == name, F.lit(False))).alias(flag) for name, flag in GROUPS]
    aggs.append(F.concat_ws(", ", F.array_sort(F.collect_set(group))).alias("new_category"))
    return mapped.groupBy("business_id").agg(*aggs)


def category_table(places: DataFrame, category_map: DataFrame) -> DataFrame:
    """The ``category`` table: ten non-NULL flags per place with entries."""
    keyed = drop_unkeyed(places, ["gmap_id"])
    groups = place_groups(category_entries(keyed), mapping_pairs(category_map))
    return groups.select("business_id", *[flag for _, flag in GROUPS])


def business_table(places: DataFrame, zips: DataFrame, category_map: DataFrame) -> DataFrame:
    """The ``business`` table: one row per place key with location, hours
    JSON, closed flag, joined categories and mapped groups."""
    keyed = drop_unkeyed(places, ["gmap_id"])
    groups = place_groups(category_entries(keyed), mapping_pairs(category_map))
    survivors = dedupe_places(keyed)
    located = locate(survivors, zips)
    shaped = located.select(
        F.col("gmap_id").alias("business_id"), "name", "description", "address",
        "county", "city", "latitude", "longitude", "avg_rating", "num_of_reviews", "url",
        flag_closed().alias("is_permanently_closed"),
        encode_hours("hours").alias("hours"),
        F.concat_ws(", ", F.col("category")).alias("original_category"))
    joined = shaped.join(groups.select("business_id", "new_category"), "business_id", "left")
    return joined.select(*BUSINESS_COLUMNS)


def build_places(places: DataFrame, zips: DataFrame, category_map: DataFrame):
    """Raw places -> (business, category)."""
    return business_table(places, zips, category_map), category_table(places, category_map)
