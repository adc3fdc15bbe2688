"""The category mapping document: one JSON document whose ``details``
array lists (original_category, assigned_group, confidence_score).

The vocabulary grows with the feed, so the document is never built as one
row.  It is written as text, one detail object per line between a header
line and a footer line, sorted by category with Spark's external sort and
streamed by one writer task; the result is still a single valid JSON
document.  Reading parses those lines independently (in parallel); a
document in any other layout is read whole with the multi-line JSON reader.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DETAIL_SCHEMA = "original_category string, assigned_group string, confidence_score double"
# The last array element closes the document; readers skip it (all NULL).
_CLOSING = '{"original_category":null,"assigned_group":null,"confidence_score":null}]}'


def write_mapping_document(mapping: DataFrame, path: str, model_name: str = "seed-overlap") -> None:
    """Write the mapping as one JSON document with ``model_info``,
    ``statistics`` and the ``details`` array (sorted by category)."""
    spark = mapping.sparkSession
    n = mapping.count()  # one scalar for the statistics section
    header = json.dumps({"model_info": {"name": model_name, "type": "overlap"},
                         "statistics": {"categories": n}})[:-1] + ', "details": ['
    entries = mapping.select(
        F.lit(1).alias("k"), F.col("original_category").alias("c"),
        F.concat(F.to_json(F.struct("original_category", "assigned_group", "confidence_score")),
                 F.lit(",")).alias("value"))
    ends = spark.createDataFrame([(0, "", header), (2, "", _CLOSING)], "k int, c string, value string")
    # A shuffle, so that the mapping itself is still computed by many tasks.
    lines = ends.unionByName(entries).repartition(1).sortWithinPartitions("k", "c")
    lines.select("value").write.mode("overwrite").text(path)


def _pick(entries: DataFrame, fields: set, *names):
    cols = [F.nullif(F.trim(F.col(n)), F.lit("")) for n in names if n in fields]
    if not cols:
        return F.lit(None).cast("string")
    return F.coalesce(*cols) if len(cols) > 1 else cols[0]


def read_mapping(spark: SparkSession, path: str) -> DataFrame:
    """Mapping rows from a mapping document.  Entries may use the older
    keys ``category`` and ``group``; blank entries are skipped."""
    lines = spark.read.text(path).select(
        F.from_json(F.regexp_replace(F.trim("value"), r",$", ""),
                    "original_category string, assigned_group string, confidence_score double, "
                    "category string, group string").alias("d")).select("d.*")
    fields = {"original_category", "assigned_group", "category", "group"}
    rows = lines.select(_pick(lines, fields, "original_category", "category").alias("original_category"),
                        _pick(lines, fields, "assigned_group", "group").alias("assigned_group"),
                        F.col("confidence_score").cast("double").alias("confidence_score"))
    rows = rows.where(F.col("original_category").isNotNull() & F.col("assigned_group").isNotNull())
    if not rows.isEmpty():
        return rows
    whole = spark.read.option("multiLine", True).json(path)
    entries = whole.select(F.explode("details").alias("d")).select("d.*")
    names = set(entries.columns)
    conf = F.col("confidence_score").cast("double") if "confidence_score" in names else F.lit(None).cast("double")
    out = entries.select(_pick(entries, names, "original_category", "category").alias("original_category"),
                         _pick(entries, names, "assigned_group", "group").alias("assigned_group"),
                         conf.alias("confidence_score"))
    return out.where(F.col("original_category").isNotNull() & F.col("assigned_group").isNotNull())
