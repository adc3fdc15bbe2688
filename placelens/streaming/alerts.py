"""Alerts on bad reviews while review lines land.

The lines are merged into the review table as in ``placelens.streaming.ingest``.
After each batch the bad reviews of the partitions it changed are counted anew, and
the alerts follow from these counts.  So a late review can join two series, a better
rating can end an alert, and a replayed batch changes nothing.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from placelens.operators.bursts import PIECES, burst_pieces, bursts
from placelens.operators.sentiment import RatingScorer
from placelens.plans import upsert
from placelens.sources.tables import read_table, write_table
from placelens.streaming.ingest import ingest_reviews


def refresh_alerts(spark: SparkSession, root: str, parts: DataFrame, gap: timedelta, min_reviews: int) -> None:
    """Bring the alerts under ``root`` up to date after a change in ``parts``."""
    path = os.path.join(root, "bad_reviews")
    changed = read_table(spark, os.path.join(root, "review")).where(upsert.in_parts(parts))
    staging = upsert.Staging(spark)
    try:
        pieces = staging.stage(burst_pieces(changed, gap, *upsert.PART_KEYS), "bad-reviews")
        upsert.replace_parts(spark, pieces, path, parts)
    finally:
        staging.clear()
    kept = spark.read.schema(PIECES).parquet(path)
    write_table(bursts(kept, gap, min_reviews), os.path.join(root, "alerts"))


def watch_reviews(spark: SparkSession, landing_dir: str, root: str, checkpoint: str, gap: timedelta = timedelta(days=14),
                  min_reviews: int = 3, files_per_batch: int = 1) -> DataFrame:
    """Take in everything that has landed under ``landing_dir`` since the last call
    and return the alerts: business, times of the first and last bad review, number.
    ``gap`` and ``min_reviews`` must stay the same for one ``root``."""
    ingest_reviews(spark, landing_dir, root, checkpoint, RatingScorer(), files_per_batch=files_per_batch,
                   after_merge=lambda parts: refresh_alerts(spark, root, parts, gap, min_reviews))
    path = os.path.join(root, "alerts")
    return read_table(spark, path) if upsert.table_exists(spark, path) else spark.createDataFrame([], PIECES)
