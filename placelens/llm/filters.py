"""A membership filter of one fixed size, however many values it holds.

It lets every value of a column through and most others not, so that rows
without a partner in a later join can be dropped where they are read."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.llm.shingles import mixed

_BITS = 22


def _slots(values: np.ndarray) -> np.ndarray:
    return (mixed(values.astype(np.int64).view(np.uint64)) >> np.uint64(64 - _BITS)).astype(np.int64)


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen = np.zeros(1 << _BITS, bool)
    for batch in batches:
        seen[_slots(batch["value"].to_numpy())] = True
    words = np.packbits(seen).view(np.int64)
    used = np.flatnonzero(words)
    yield pd.DataFrame({"word": used, "bits": words[used]})


def filter_of(df: DataFrame, column: str) -> np.ndarray:
    """The filter (half a megabyte) for a column of whole numbers."""
    values = df.select(F.col(column).cast("long").alias("value")).where("value IS NOT NULL")
    found = values.mapInPandas(_packed, "word int, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    words = np.zeros((1 << _BITS) // 64, np.int64)
    words[found["word"]] = found["bits"]
    return words.view(np.uint8)


def passes(wanted: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values may be in the column."""
    slots = _slots(values)
    return (wanted[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8)) & 1 == 1
