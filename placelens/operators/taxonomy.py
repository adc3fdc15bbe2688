"""Category taxonomy: build the category -> group mapping from the feed's
vocabulary, assign groups to places, and summarise the assignment.

The default classifier scores each distinct category against each group's
seed words by word overlap, with add-one smoothing normalised over the
groups, so every category gets a best group and a confidence of at least
1 / number of groups.  It runs as a join of category words to the seed
words (a broadcast of the small seed table) and an aggregate; no category
pair is ever enumerated against every group.  A caller can plug in any
other scorer with the same output (``original_category, assigned_group,
confidence_score``), e.g. batched model inference through ``mapInPandas``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.functions.sizing import broadcast_if_small
from placelens.functions.text import is_blank, strip_ws, word_list
from placelens.schemas import GROUPS, UNCATEGORIZED

SMOOTHING = 1.0


def category_vocabulary(places: DataFrame) -> DataFrame:
    """Distinct categories over all rows, stripped, empty ones skipped."""
    return (places.select(F.explode("category").alias("c"))
            .select(strip_ws("c").alias("original_category"))
            .where(F.col("original_category").isNotNull() & (F.col("original_category") != ""))
            .distinct())


def _group_order(group_seeds: DataFrame) -> DataFrame:
    spark = group_seeds.sparkSession
    order = spark.createDataFrame([(name, i) for i, (name, _) in enumerate(GROUPS)],
                                  "group_name string, group_order int")
    return group_seeds.join(F.broadcast(order), "group_name", "left").select(
        "group_name", F.coalesce("group_order", F.lit(len(GROUPS))).alias("group_order"), "seeds")


def classify_categories(vocabulary: DataFrame, group_seeds: DataFrame,
                        smoothing: float = SMOOTHING) -> DataFrame:
    """Best group per category by seed-word overlap.  Scores over the
    groups sum to 1: (matches_g + a) / (all matches + a * groups).  Ties go
    to the earlier group in canonical order; confidence has 4 places."""
    groups = _group_order(group_seeds)
    n_groups = len(GROUPS)
    seeds = broadcast_if_small(groups.select(
        "group_name", "group_order", F.explode(F.transform("seeds", F.lower)).alias("word")).distinct())
    words = vocabulary.select("original_category", F.explode(F.array_distinct(
        word_list("original_category"))).alias("word"))
    matches = (words.join(seeds, "word").groupBy("original_category", "group_name", "group_order")
               .agg(F.count(F.lit(1)).alias("m")))
    best = matches.groupBy("original_category").agg(
        F.sum("m").alias("total"),
        F.max(F.struct(F.col("m"), (-F.col("group_order")).alias("neg_order"), F.col("group_name")))
        .alias("b"))
    first_group = GROUPS[0][0]
    joined = vocabulary.join(best, "original_category", "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("double")
    top = F.coalesce(F.col("b.m"), F.lit(0)).cast("double")
    conf = F.round((top + smoothing) / (total + smoothing * n_groups), 4)
    return joined.select("original_category",
                         F.coalesce(F.col("b.group_name"), F.lit(first_group)).alias("assigned_group"),
                         conf.alias("confidence_score"))


def business_groups(places: DataFrame, category_map: DataFrame) -> DataFrame:
    """Per place key: sorted distinct groups of its stripped categories over
    all rows; unmapped categories give 'Uncategorized'.  Mapping entries with
    blank or NULL parts are skipped and both sides are stripped."""
    pairs = (category_map.where(~is_blank("original_category") & ~is_blank("assigned_group"))
             .select(strip_ws("original_category").alias("category"),
                     strip_ws("assigned_group").alias("assigned_group")).distinct())
    cats = (places.where(F.col("gmap_id").isNotNull())
            .select("gmap_id", F.explode("category").alias("c"))
            .select("gmap_id", strip_ws("c").alias("category"))
            .where(F.col("category").isNotNull() & (F.col("category") != "")).distinct())
    mapped = cats.join(broadcast_if_small(pairs), "category", "left").select(
        "gmap_id", F.coalesce("assigned_group", F.lit(UNCATEGORIZED)).alias("g")).distinct()
    return mapped.groupBy("gmap_id").agg(F.array_sort(F.collect_list("g")).alias("groups"))


def multi_group_distribution(groups: DataFrame) -> DataFrame:
    """Among places in two or more groups: places and share per group
    count ('Uncategorized' counts as a group)."""
    from placelens.functions.numeric import pct_2
    multi = groups.where(F.size("groups") >= 2)
    counts = multi.groupBy(F.size("groups").cast("int").alias("group_count")).agg(
        F.count(F.lit(1)).alias("places"))
    total = counts.agg(F.sum("places")).first()[0] or 0  # one scalar
    return counts.select("group_count", "places", pct_2(F.col("places"), F.lit(total)).alias("pct"))


def group_sizes(category_map: DataFrame, group_seeds: DataFrame) -> DataFrame:
    """Distinct non-blank categories the mapping assigns to each group of
    the seed table, zero-filled."""
    pairs = (category_map.where(~is_blank("original_category") & ~is_blank("assigned_group"))
             .select("original_category", F.col("assigned_group").alias("group_name")).distinct())
    counts = pairs.groupBy("group_name").agg(F.count_distinct("original_category").alias("categories"))
    return (group_seeds.select("group_name").distinct().join(counts, "group_name", "left")
            .select("group_name", F.coalesce("categories", F.lit(0)).cast("long").alias("categories")))


def attribute_tags(places: DataFrame) -> DataFrame:
    """Per place key: distinct attribute values over all rows, stripped and
    lower-cased, sorted (section names are not tags)."""
    keyed = places.where(F.col("gmap_id").isNotNull())
    vals = (keyed.select("gmap_id", F.explode("misc").alias("section", "vals"))
            .select("gmap_id", F.explode("vals").alias("t"))
            .select("gmap_id", F.lower(strip_ws("t")).alias("t"))
            .where(F.col("t").isNotNull()).distinct())
    tags = vals.groupBy("gmap_id").agg(F.array_sort(F.collect_list("t")).alias("tags"))
    ids = keyed.select("gmap_id").distinct()
    return ids.join(tags, "gmap_id", "left").select(
        "gmap_id", F.coalesce("tags", F.array().cast("array<string>")).alias("tags"))


def match_attributes(places: DataFrame, tags: list[str]) -> DataFrame:
    """Places whose tags include every requested tag (stripped,
    lower-cased); an empty request matches every keyed place."""
    spark = places.sparkSession
    wanted = [r["t"] for r in spark.createDataFrame([(t,) for t in tags], "t string")
              .select(F.lower(strip_ws("t")).alias("t")).distinct().collect()] if tags else []
    tagged = attribute_tags(places)
    if not wanted:
        return tagged
    need = F.array(*[F.lit(t) for t in wanted])
    return tagged.where(F.size(F.array_except(need, F.col("tags"))) == 0)
