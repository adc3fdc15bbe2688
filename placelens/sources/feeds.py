"""Raw JSON-lines feeds: parse against the fixed schemas and quarantine.

A line is valid when it is one JSON object whose declared fields, where
present, have the declared types (integers must be JSON integers, hours a
list of lists, MISC an object of string lists, ...).  Undeclared fields are
ignored; blank and truncated lines are malformed.

The parse keeps Spark's corrupt-record column in the schema, which stops
Catalyst from pruning unread fields out of ``from_json``: the set of valid
lines is the same whichever columns a later step selects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placelens.functions.json import holds_types, json_object, once, wrong_fields
from placelens.functions.text import is_blank
from placelens.schemas import PLACE_FEED_SCHEMA, REVIEW_FEED_SCHEMA

CORRUPT = "_corrupt_record"
FEED_SCHEMAS = {"place": PLACE_FEED_SCHEMA, "review": REVIEW_FEED_SCHEMA}
_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])


def parse_json(line: Column, feed: str) -> Column:
    """Struct of the feed's fields plus the corrupt-record field."""
    return F.from_json(line, _with_corrupt(FEED_SCHEMAS[feed]), _OPTIONS)


def line_is_valid(line: Column, parsed: Column, feed: str) -> Column:
    """The typed read alone would take a number for text, or text after the
    object, so the types in the line itself are checked too."""
    holds = once(json_object(line), lambda found: found.isNotNull() & holds_types(found, FEED_SCHEMAS[feed]))
    return once(parsed, lambda read: read.isNotNull() & read[CORRUPT].isNull()) & holds


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Validity of every landed line: ``line_id, feed, file_name, line_no,
    landed_at, line, is_valid, is_blank`` plus the parsed ``place`` and
    ``review`` structs (only the one of the line's feed is filled)."""
    line = F.col("line")
    place = F.when(F.col("feed") == "place", parse_json(line, "place"))
    review = F.when(F.col("feed") == "review", parse_json(line, "review"))
    return (lines
            .withColumn("place", place)
            .withColumn("review", review)
            .withColumn("is_blank", is_blank(line))
            .withColumn("is_valid", F.coalesce(
                F.when(F.col("feed") == "place", line_is_valid(line, F.col("place"), "place"))
                 .when(F.col("feed") == "review", line_is_valid(line, F.col("review"), "review")),
                F.lit(False))))


def feed_validity(lines: DataFrame) -> DataFrame:
    """One row per landed line with its validity flag."""
    return parse_feed_lines(lines).select("line_id", "feed", "file_name", "line_no", "is_valid")


def valid_places(parsed: DataFrame) -> DataFrame:
    """Typed place rows of valid place lines, with landing metadata; the
    feed's MISC becomes ``misc`` as in the place table."""
    fields = [F.col("place")[f.name].alias("misc" if f.name == "MISC" else f.name)
              for f in PLACE_FEED_SCHEMA.fields]
    return (parsed.where((F.col("feed") == "place") & F.col("is_valid"))
            .select(*fields, "line_id", "file_name", "landed_at"))


def valid_reviews(parsed: DataFrame) -> DataFrame:
    """Typed review rows of valid review lines, with landing metadata."""
    fields = [F.col("review")[f.name].alias(f.name) for f in REVIEW_FEED_SCHEMA.fields]
    return (parsed.where((F.col("feed") == "review") & F.col("is_valid"))
            .select(*fields, "line_id", "file_name", "landed_at"))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Malformed lines with what is needed to mend them and land them again:
    ``line_id, feed, file_name, line_no, reason, fields, line``.

    ``reason``: 'blank', 'not_object' (anything but one whole JSON object) or
    'wrong_type'; then ``fields`` names the fields at fault, else it is empty."""
    found = json_object(F.col("line"))
    by_feed = [F.when(F.col("feed") == feed, wrong_fields(found, schema)) for feed, schema in FEED_SCHEMAS.items()]
    reason = F.when(F.col("is_blank"), "blank").when(found.isNull(), "not_object").otherwise("wrong_type")
    fields = F.when(reason == "wrong_type", F.coalesce(*by_feed))
    return parsed.where(~F.col("is_valid")).select(
        "line_id", "feed", "file_name", "line_no", reason.alias("reason"),
        F.coalesce(fields, F.array().cast("array<string>")).alias("fields"), "line")


def read_feed(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read JSON-lines files of one feed against its fixed schema and keep
    the valid rows.  Adds ``file_name`` (the source file) to each row."""
    raw = (spark.read.text(path)
           .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_name")))
    parsed = raw.select("line", "file_name", parse_json(F.col("line"), feed).alias("p"))
    valid = parsed.where(F.coalesce(line_is_valid(F.col("line"), F.col("p"), feed), F.lit(False)))
    fields = [F.col("p")[f.name].alias("misc" if f.name == "MISC" else f.name)
              for f in FEED_SCHEMAS[feed].fields]
    return valid.select(*fields, "file_name")
