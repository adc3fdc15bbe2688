"""Streaming ingestion of landed review lines into the silver review table.

Reviews are historical and may land years late, so an event-time watermark
would drop valid rows.  State therefore lives in tables, not in the stream:
each micro-batch (one landed file, ``maxFilesPerTrigger=1``) is parsed,
its malformed lines are written to a quarantine partition named by the
batch id, and its valid rows are merged into the partitioned silver tables
(see ``placelens.plans.upsert``), after which the monthly, yearly and
lifetime rollups are brought up to date.  Progress is checkpointed; a restarted query resumes
after the last committed batch, and a replayed batch rewrites the same
partitions with the same rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placelens.plans import upsert
from placelens.sources.feeds import quarantine, valid_reviews
from placelens.sources.tables import write_table

LANDING_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])


#: Merges that a backlog of landed files is taken in with, at most.
MOST_BATCHES = 8


def batch_files(landed: int, least: int = 1) -> int:
    """How many files a batch should hold to take in ``landed`` files.

    Reviews of one file fall in almost every month, so each merge rewrites most of
    the table.  With batches of a fixed size, the work would grow with the square
    of the backlog."""
    return max(least, -(-landed // MOST_BATCHES))


def review_batch_handler(spark: SparkSession, root: str, scorer, business: DataFrame | None = None,
                         after_merge: Callable[[DataFrame], None] | None = None):
    """The ``foreachBatch`` function: quarantine, merge, refresh rollups, then
    call ``after_merge`` with the partitions of the review table that changed."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("feed") == "review").select(*[f.name for f in LANDING_SCHEMA.fields])
        staging = upsert.Staging(spark)
        try:
            parsed = staging.parse(lines)
            write_table(quarantine(parsed), os.path.join(root, "quarantine", f"batch={batch_id}"))
            rows = valid_reviews(parsed)
            if rows.isEmpty():
                return
            parts = upsert.merge_reviews(spark, root, rows, scorer)
        finally:
            staging.clear()
        if business is not None:
            upsert.refresh_stats(spark, root, business, parts)
        if after_merge is not None:
            after_merge(parts)
    return handle


def ingest_reviews(spark: SparkSession, landing_dir: str, root: str, checkpoint: str, scorer,
                   business: DataFrame | None = None, files_per_batch: int = 1,
                   after_merge: Callable[[DataFrame], None] | None = None):
    """Run the review ingestion over everything landed under
    ``landing_dir`` (Parquet files of landed lines) and stop; a later call
    picks up only files that landed since.  Returns the finished query."""
    stream = (spark.readStream.schema(LANDING_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true")
              .parquet(landing_dir))
    query = (stream.writeStream
             .foreachBatch(review_batch_handler(spark, root, scorer, business, after_merge))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query
