"""Broadcast only what is proven small.

``broadcast_if_small`` measures a lookup table (a cheap job that stops early)
and hints a broadcast only when the table fits.  A larger table is returned
unchanged, so the join falls back to a shuffle join and AQE can still pick a
broadcast from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOOKUP_MAX_ROWS = 500_000
LOOKUP_MAX_BYTES = 64 * 1024 * 1024


def is_small(df: DataFrame, max_rows: int = LOOKUP_MAX_ROWS, max_bytes: int = LOOKUP_MAX_BYTES) -> bool:
    """At most so many rows, and so many bytes when written as JSON?"""
    size = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    rows, written = df.limit(max_rows + 1).agg(F.count(F.lit(1)), size).first()
    return rows <= max_rows and (written or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = LOOKUP_MAX_ROWS) -> DataFrame:
    return F.broadcast(df) if is_small(df, max_rows) else df
