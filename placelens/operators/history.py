"""The history of every place: one row per version, with what changed and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelens.operators.places import business_table
from placelens.schemas import BUSINESS_COLUMNS, PLACE_COLUMNS


def _comparable(column: str):
    """Hours are compared as JSON objects, whatever the order of their days."""
    if column != "hours":
        return F.col(column)
    return F.array_sort(F.map_entries(F.from_json(column, "map<string,string>")))


def place_states(places: DataFrame, valid_places: DataFrame, zips: DataFrame, category_map: DataFrame) -> DataFrame:
    """The business row of every place before the first landing and after each
    landing that has a valid line of it: ``valid_from`` (NULL for the feed the
    landings started from) and the columns of the business table.

    Each state goes through the rules of the business table as a place of its own,
    keyed by place and landing, so one pass builds all of them."""
    last_line = Window.partitionBy("gmap_id", "landed_at").orderBy(F.desc("line_id"))
    landed = (valid_places.where(F.col("gmap_id").isNotNull()).withColumn("_rn", F.row_number().over(last_line))
              .where("_rn = 1").select(*PLACE_COLUMNS, "landed_at"))
    start = places.where(F.col("gmap_id").isNotNull()).select(*PLACE_COLUMNS, F.lit(None).cast("timestamp").alias("landed_at"))
    states = start.unionByName(landed).withColumn("gmap_id", F.struct("gmap_id", "landed_at"))
    rest = [c for c in BUSINESS_COLUMNS if c != "business_id"]
    return business_table(states, zips, category_map).select(
        F.col("business_id.gmap_id").alias("business_id"), F.col("business_id.landed_at").alias("valid_from"), *rest)


def place_history(states: DataFrame) -> DataFrame:
    """Versions of every place from its ``place_states``: a landing that changes
    nothing starts none, and a return to earlier values starts a new one.

    ``version`` counts from 1, ``valid_to`` is when the next version began (NULL for
    the last) and ``changed`` names the columns that differ from the version before."""
    rest = [c for c in BUSINESS_COLUMNS if c != "business_id"]
    in_time = Window.partitionBy("business_id").orderBy(F.asc_nulls_first("valid_from"))
    compared = states.withColumn("_now", F.struct(*[_comparable(c).alias(c) for c in rest])).withColumns(
        {"_before": F.lag("_now").over(in_time), "version": F.row_number().over(in_time)})
    differ = F.array_compact(F.array(*[F.when(~F.col(f"_now.{c}").eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in sorted(rest)]))
    changed = F.when(F.col("version") == 1, F.array().cast("array<string>")).otherwise(differ)
    versions = compared.withColumn("changed", changed).where((F.col("version") == 1) | (F.size("changed") > 0))
    return versions.withColumns({"version": F.row_number().over(in_time), "valid_to": F.lead("valid_from").over(in_time)}).select(
        "business_id", "version", "valid_from", "valid_to", "changed", *rest)
