"""Joins of near rows by cells.

Every row lives in one cell and visits those cells where a near row could
live.  Then two near rows meet in exactly one cell, at least one of them at
home.  Cells that hold many rows are split into blocks, and each block of
residents meets every other block in a task of its own, so that no task holds
a whole large cell and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.functions.sizing import broadcast_if_small

#: Rows of one block, and rows that a task should hold if its cells are small.
BLOCK_ROWS = 10_000
TASK_ROWS = 20_000


def meetings(placed: DataFrame, node: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal ``placed`` rows (``home`` cell, ``visits``: array of other cells,
    and any payload with a unique ``node``) to tasks.

    Adds cell, i, j and ``resident``.  Rows of one (cell, i, j) are to be
    compared: residents with visitors, and where i = j also with each other.
    Group by ``task`` and take them apart with ``met``."""
    payload = [c for c in placed.columns if c not in ("home", "visits")]
    everywhere = F.concat(F.array(F.struct(F.col("home").alias("cell"), F.lit(True).alias("lives"))),
                          F.transform("visits", lambda c: F.struct(c.alias("cell"), F.lit(False).alias("lives"))))
    rows = placed.select(*payload, F.inline(everywhere))
    sizes = rows.groupBy("cell").agg(F.count_if("lives").alias("residents"), F.count_if(~F.col("lives")).alias("visitors"))
    large = sizes.where(F.greatest("residents", "visitors") > block_rows)
    blocks = lambda c: F.greatest(F.lit(1), F.coalesce(F.ceil(F.col(c) / block_rows), F.lit(1))).cast("int")
    rows = rows.join(broadcast_if_small(large), "cell", "left").withColumns({"homes": blocks("residents"), "others": blocks("visitors")})
    own = F.pmod(F.xxhash64(F.col(node), F.lit(7)), F.when(F.col("lives"), F.col("homes")).otherwise(F.col("others"))).cast("int")

    spot = lambda i, j, resident: F.struct(i.cast("int").alias("i"), j.cast("int").alias("j"), F.lit(resident).alias("resident"))
    upto = lambda a, b: F.when(a <= b, F.sequence(a, b)).otherwise(F.array().cast("array<int>"))
    zero, homes, others, block = F.lit(0), F.col("homes"), F.col("others"), F.col("block")
    as_resident = F.concat(F.transform(upto(block, homes - 1), lambda j: spot(F.col("block"), j, True)),
                           F.transform(upto(homes + 1, homes + others - 1), lambda j: spot(F.col("block"), j, True)),
                           F.transform(upto(zero, block - 1), lambda i: spot(i, F.col("block"), False)))
    as_visitor = F.transform(upto(zero, homes - 1), lambda i: spot(i, F.when(F.col("block") == 0, i).otherwise(F.col("homes") + F.col("block")), False))
    dealt = rows.withColumn("block", own).select(*payload, "cell", F.inline(F.when(F.col("lives"), as_resident).otherwise(as_visitor)))
    tasks = max(1, rows.count() // TASK_ROWS)
    return dealt.withColumn("task", F.pmod(F.xxhash64("cell", "i", "j"), F.lit(tasks)))


def met(task: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Positions of the residents and the visitors of each meeting in a task,
    in the order of the table, and whether residents also meet each other."""
    cell, i, j = (task.column(c).to_numpy() for c in ("cell", "i", "j"))
    resident = task.column("resident").to_numpy()
    order = np.lexsort((j, i, cell))
    new = np.any([np.diff(x[order]) != 0 for x in (cell, i, j)], axis=0)
    for rows in np.split(order, np.flatnonzero(new) + 1):
        lives = resident[rows]
        if lives.any():
            yield rows[lives], rows[~lives], bool(i[rows[0]] == j[rows[0]])
