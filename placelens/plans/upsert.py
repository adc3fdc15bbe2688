"""Incremental merges of newly landed lines into the silver tables.

Reviews: the silver review table and a *state* table of the surviving raw
rows are both partitioned by year of the review and by a hash bucket of its
business.  Newly landed reviews fall in almost every month, so smaller partitions
would spare no reading, and each costs files and time at every merge.  A merge reads only the partitions its new rows fall in
(partition pruning), applies the same survivor rule to old and new rows
together, scores only rows that are new or changed, stages the result under the
checkpoint folder and overwrites just those partitions (dynamic partition
overwrite).  Replaying the same lines changes nothing, because the survivor
rule depends only on row content.

The number of buckets is chosen when the tables are built, so that one bucket of
a year is a fair amount of work, and kept beside them.

Places: the latest valid line of each landed place key replaces that key's
raw rows, then the silver place rules run again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelens.config import checkpoint_partitioned, work_dir
from placelens.operators import places as P
from placelens.operators import quality as Q
from placelens.operators import reviews as R
from placelens.operators import rollups as U
from placelens.operators.sentiment import score_reviews
from placelens.schemas import PLACE_COLUMNS, REVIEW_COLUMNS, SILVER_REVIEW_COLUMNS
from placelens.sources.feeds import parse_feed_lines
from placelens.sources.tables import read_table, write_report, write_table

PART_KEYS = ["year", "bucket"]
BUCKET_ROWS = 2_000_000
#: How Spark names the folder of a partition without a value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def with_parts(df: DataFrame, buckets: int, business: str = "business_id", time: str | Column = "time") -> DataFrame:
    """Add the partition that a review belongs to."""
    return df.withColumns({"year": F.year(time), "bucket": F.pmod(F.xxhash64(business), F.lit(buckets)).cast("int")})


def bucket_count(spark: SparkSession, root: str) -> int:
    """Buckets per year of the review tables under ``root``."""
    path = os.path.join(root, "layout")
    return spark.read.schema("buckets int").json(path).first()[0] if table_exists(spark, path) else 1


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class Staging:
    """Fresh staging folders under the work folder; ``clear`` removes the
    folders this object created (and nothing else) once their rows have
    been written to their final place."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to a new staging folder and read it back, cutting its
        lineage from the tables it will overwrite."""
        path = work_dir(self.spark, "staging", f"{name}-{uuid.uuid4().hex}")
        self.paths.append(path)
        write_table(df, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def parse(self, lines: DataFrame) -> DataFrame:
        """Landed lines, parsed once for all steps that read them.  They are dealt out
        first, as parsing takes long and a landing may be a single file."""
        return self.stage(parse_feed_lines(lines.repartition("line_id")), "parsed")

    def clear(self) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in self.paths:
            hpath = jvm.org.apache.hadoop.fs.Path(path)
            hpath.getFileSystem(conf).delete(hpath, True)
        self.paths = []


def init_review_state(spark: SparkSession, reviews: DataFrame, root: str, scorer, buckets: int | None = None) -> None:
    """Build the review state and silver review tables from raw reviews.  By
    default a bucket of an average year holds up to BUCKET_ROWS rows."""
    if buckets is None:
        rows, years = reviews.agg(F.count("*"), F.count_distinct(F.year(R.review_time()))).first()
        buckets = 1 + rows // (BUCKET_ROWS * max(years, 1))
    write_report(spark.createDataFrame([(buckets,)], "buckets int"), os.path.join(root, "layout"))
    rows = with_parts(R.keyed_reviews(reviews.select(*REVIEW_COLUMNS)), buckets, "gmap_id", R.review_time())
    _write_reviews(spark, R.dedupe_reviews(rows.withColumn("fresh", F.lit(True))), root, scorer)


def _write_reviews(spark: SparkSession, survivors: DataFrame, root: str, scorer, scored: DataFrame | None = None) -> None:
    """Write the partitions of ``survivors``: the whole tables, or beside the
    ``scored`` silver rows of the same partitions.  Only ``fresh`` rows are
    scored.  The state comes last: if a run stops before it, a rerun finds the
    rows fresh again."""
    staging = Staging(spark)
    replace = scored is None
    try:
        # All rows of a new table are scored, which reads them twice by their id.
        staged = checkpoint_partitioned(survivors) if replace else staging.stage(survivors, "review-state")
        fresh = staged.where("fresh")
        silver = score_reviews(R.shape_reviews(fresh), scorer).select(*SILVER_REVIEW_COLUMNS)
        if scored is not None:
            silver = silver.unionByName(scored.join(fresh.select("review_id"), "review_id", "left_anti").select(*SILVER_REVIEW_COLUMNS))
        write_parts(with_parts(silver, bucket_count(spark, root)), os.path.join(root, "review"), replace, ["business_id", "time"])
        write_parts(staged.select(*REVIEW_COLUMNS, *PART_KEYS), os.path.join(root, "review_state"), replace)
    finally:
        staging.clear()


def in_parts(parts: DataFrame) -> Column:
    """Condition on the partition columns with the values written out, so that
    a scan opens only these partitions.  A table has few of them for any size.
    ``parts`` may also name single months."""
    by_month: dict[tuple[int | None, int | None], list[int]] = {}
    month = F.col("month") if "month" in parts.columns else F.lit(None)
    for year, month, bucket in parts.select("year", month, "bucket").distinct().collect():
        by_month.setdefault((year, month), []).append(bucket)
    # Months of a year that share their buckets go into one condition: a change
    # often touches almost every month, and each condition costs planning time.
    alike: dict[tuple[int | None, tuple[int, ...]], list[int | None]] = {}
    for (year, month), buckets in by_month.items():
        alike.setdefault((year, tuple(sorted(buckets))), []).append(month)
    listed = lambda values: ", ".join(map(str, values))
    within = lambda months: "" if None in months else f" AND month IN ({listed(months)})"
    conditions = [("year IS NULL" if year is None else f"year = {year}{within(months)}") + f" AND bucket IN ({listed(buckets)})"
                  for (year, buckets), months in alike.items()]
    return F.expr(" OR ".join(f"({c})" for c in conditions) or "false")


def merge_reviews(spark: SparkSession, root: str, new_rows: DataFrame, scorer) -> DataFrame:
    """Merge raw review rows into the tables under ``root``; returns the
    affected partitions."""
    keyed = R.keyed_reviews(new_rows.select(*REVIEW_COLUMNS))
    new = with_parts(keyed, bucket_count(spark, root), "gmap_id", R.review_time()).withColumn("fresh", F.lit(True))
    parts = new.select(*PART_KEYS).distinct().checkpoint(eager=True)
    if table_exists(spark, os.path.join(root, "review_state")):
        touched = in_parts(parts)
        old = read_table(spark, os.path.join(root, "review_state")).where(touched).withColumn("fresh", F.lit(False))
        survivors = R.dedupe_reviews(old.unionByName(new), F.asc("fresh"))
        _write_reviews(spark, survivors, root, scorer, read_table(spark, os.path.join(root, "review")).where(touched))
    else:
        _write_reviews(spark, R.dedupe_reviews(new), root, scorer)
    return parts


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, os.path.join(root, "review")).select(*SILVER_REVIEW_COLUMNS)


def write_parts(df: DataFrame, path: str, replace: bool, sort_within: list[str] | None = None, grouped: bool = False) -> None:
    """Write a table in partitions: all of it, or those that ``df`` has rows for.
    A table without rows gets one empty partition, so that it can be read."""
    write_table(df, path, partition_by=PART_KEYS, sort_within=sort_within, replace=replace, grouped=grouped)
    if replace and df.sparkSession.read.schema(df.schema).parquet(path).isEmpty():
        write_table(df.drop(*PART_KEYS), os.path.join(path, *(f"{key}=0" for key in PART_KEYS)))


def replace_parts(spark: SparkSession, df: DataFrame, path: str, parts: DataFrame | None, sort_within: list[str] | None = None,
                  grouped: bool = False) -> None:
    """Write the given partitions of a table, whose new rows are ``df``, or all
    of it.  A partition that has lost its last row becomes empty.  ``df`` may read
    the partitions that it replaces, as they are swapped once all rows are written."""
    whole = parts is None or not table_exists(spark, path)
    emptied = [] if whole else parts.select(*PART_KEYS).subtract(df.select(*PART_KEYS)).collect()
    write_parts(df, path, whole, sort_within, grouped)
    for row in emptied:
        folder = os.path.join(path, *(f"{key}={NO_VALUE if row[key] is None else row[key]}" for key in PART_KEYS))
        if table_exists(spark, folder):
            write_table(spark.createDataFrame([], df.drop(*PART_KEYS).schema), folder)


def refresh_partials(spark: SparkSession, root: str, accepted: DataFrame, parts: DataFrame | None) -> DataFrame:
    """Replace the kept sums per business and month for the given partitions,
    whose accepted reviews are ``accepted``; returns all sums."""
    path = os.path.join(root, "stats_partials")
    sums = U.partials(U.with_calendar(accepted), ["business_id", "month", *PART_KEYS], with_dates=True)
    staging = Staging(spark)
    try:
        replace_parts(spark, staging.stage(sums, "stats-partials"), path, parts)
    finally:
        staging.clear()
    return read_table(spark, path)


def refresh_stats(spark: SparkSession, root: str, business: DataFrame, parts: DataFrame | None = None) -> None:
    """Build the monthly, yearly and lifetime rollups, or bring them up to date
    after a change in the given partitions.

    Only the accepted silver reviews of these partitions are read (rows of
    unknown businesses or bad ratings are left out, as in gold).  Their sums are
    kept per business and month, and the coarser rollups add these up."""
    silver = read_table(spark, os.path.join(root, "review"))
    if parts is not None:
        silver = silver.where(in_parts(parts))
    known = business.select("business_id").distinct()
    kept = refresh_partials(spark, root, silver.where(Q.row_accepted()).join(known, "business_id", "left_semi"), parts)
    _, yearly, total = U.stats_from_monthly_partials(kept)
    write_table(yearly, os.path.join(root, "stats_yearly"))
    write_table(total, os.path.join(root, "stats_total"))


def read_monthly_stats(spark: SparkSession, root: str) -> DataFrame:
    """The monthly rollup, from the sums kept by ``refresh_stats``."""
    return U.stats_from_monthly_partials(read_table(spark, os.path.join(root, "stats_partials")))[0]


def latest_place_lines(valid_places: DataFrame) -> DataFrame:
    """Per place key, its line with the latest landing (ties by the highest
    line id)."""
    w = Window.partitionBy("gmap_id").orderBy(F.desc("landed_at"), F.desc("line_id"))
    return (valid_places.where(F.col("gmap_id").isNotNull())
            .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select(*PLACE_COLUMNS, "landed_at", "line_id"))


def upsert_places(places: DataFrame, valid_places: DataFrame, zips: DataFrame,
                  category_map: DataFrame):
    """Raw place rows after applying landed lines: keys with valid lines are
    replaced by their latest line; then (business, category)."""
    latest = latest_place_lines(valid_places)
    kept = places.select(*PLACE_COLUMNS).join(latest.select("gmap_id"), "gmap_id", "left_anti")
    merged = kept.unionByName(latest.select(*PLACE_COLUMNS))
    return P.build_places(merged, zips, category_map)
