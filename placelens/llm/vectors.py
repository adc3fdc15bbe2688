"""Near copies among embeddings: an exact range join by cosine.

Vectors of length one with a cosine of at least ``c`` are at most
``r = sqrt(2 - 2c)`` apart.  Every vector lives in the cell of its nearest
pivot.  By the triangle inequality, a vector within ``r`` of it can only live
with a pivot that is at most ``2r`` further away than its own; for straight
distances the plane between the two pivots narrows this to those whose half of
space begins within ``r``.  The vector also visits these cells, and each cell is
compared on its own.  Pivots decide how the work is cut, not what is found.

Equal vectors count once, with their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.llm.cells import meetings, met
from placelens.llm.graph import components
from placelens.llm.storage import keep

COSINE = 0.98
#: The number of pivots grows with the square root of the number of vectors, up to a size that each task can hold.
MAX_PIVOTS = 512
#: Vector pairs compared by one matrix product.
PAIRS = 1 << 20
#: More than rounding can move a distance.
_SLACK = 1e-6


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length, as rows of doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _pivots(vectors: DataFrame) -> np.ndarray:
    """Some of the vectors, the same ones for the same rows.  They are cut or
    filled with zeros to one length: any points will do."""
    wanted = min(MAX_PIVOTS, 2 + math.isqrt(vectors.count()) // 16)
    drawn = [r.vector for r in vectors.orderBy(F.xxhash64("node"), "node").limit(wanted).select("vector").collect()]
    out = np.zeros((len(drawn), max(map(len, drawn), default=1)))
    for row, vector in zip(out, drawn):
        row[:len(vector)] = _unit(np.array([vector], float))[0]
    return out


def _places(unit: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each vector, and which earlier pivots' cells it must visit."""
    size = unit.shape[1]
    pivots = np.pad(pivots[:, :size], ((0, 0), (0, max(0, size - pivots.shape[1]))))
    square = lambda a: (a * a).sum(axis=1)
    away = np.maximum(square(unit)[:, None] + square(pivots) - 2 * unit @ pivots.T, 0)
    apart = np.sqrt(np.maximum(square(pivots)[:, None] + square(pivots) - 2 * pivots @ pivots.T, 0))
    home = away.argmin(axis=1)
    nearest = away[np.arange(len(unit)), home][:, None]
    near = np.sqrt(away) - np.sqrt(nearest) <= 2 * radius + _SLACK
    near &= away - nearest <= 2 * radius * apart[home] + _SLACK
    return home, near & (np.arange(len(pivots)) < home[:, None])


def _placed(pivots: np.ndarray, radius: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                home, visits = _places(_unit(_matrix(part.column("vector"))), pivots, radius)
                offsets = np.concatenate(([0], np.cumsum(visits.sum(axis=1)))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.nonzero(visits)[1]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(home), lists], [*part.schema.names, "pivot", "near"])
    return run


def _smallest(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes the smallest one that links (a, b) reach."""
    reached = np.arange(size)
    while True:
        low = np.minimum(reached[a], reached[b])
        further = reached.copy()
        np.minimum.at(further, a, low)
        np.minimum.at(further, b, low)
        further = further[further]
        if (further == reached).all():
            return reached
        reached = further


def _linked(cosine: float):
    """For the vectors of a task: how many others each is linked with there,
    and the smallest node that these links reach."""
    def run(task: pa.Table) -> pa.Table:
        task = task.sort_by("node")
        node, copies = task.column("node").to_numpy(), task.column("copies").to_numpy()
        vectors = task.column("vector").combine_chunks()
        n_links = np.zeros(len(node), np.int64)
        joined = [np.zeros((2, 0), np.int64)]
        for residents, visitors, among in met(task):
            right = np.concatenate([residents, visitors]) if among else visitors
            if not len(right):
                continue
            rows = _matrix(vectors.take(pa.array(right)))
            rows /= np.abs(rows).max(axis=1, keepdims=True)
            own = rows[:len(residents)] if among else _matrix(vectors.take(pa.array(residents)))
            own = own / np.abs(own).max(axis=1, keepdims=True)
            length = lambda x: np.sqrt((x * x).sum(axis=1))
            own_length, length_of = length(own), length(rows)
            step = max(1, PAIRS // len(right))
            for first in range(0, len(residents), step):
                part = slice(first, first + step)
                a, b = np.nonzero(own[part] @ rows.T >= cosine * own_length[part, None] * length_of)
                if among:
                    a, b = a[a + first < b], b[a + first < b]
                a, b = residents[a + first], right[b]
                np.add.at(n_links, a, copies[b])
                np.add.at(n_links, b, copies[a])
                # A tree of links joins the same nodes as all of them.
                some, (a, b) = _renumbered(a, b)
                joined.append(np.stack([some, some[_smallest(len(some), a, b)]]))
        found = np.flatnonzero(n_links)
        reached = _smallest(len(node), *np.hstack(joined))
        return pa.table({"node": node[found], "n_links": n_links[found], "reached": node[reached[found]]})
    return run


def _renumbered(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    some, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    return some, at.reshape(2, -1)


def near_vectors(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                 cosine: float = COSINE) -> DataFrame:
    """(key, n_links, component_id, kept) for every row with a key.

    Vectors are linked if their labels are equal and not NULL, they have the
    same length and their cosine is at least ``cosine``.  n_links counts other
    rows linked directly; the component is the smallest key that links reach.
    Vectors that are NULL, empty or zero or hold a NULL, NaN or infinite
    component have no links.  Equal rows are other rows to each other; different
    vectors with one key share its component and the sum of its links."""
    rows = embeddings.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = F.col("label").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    digest = F.when(sound, F.sha2(F.to_json(F.struct("label", "vector")), 256))
    rows = rows.withColumn("digest", digest)
    classes = keep(rows.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("id").alias("node"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")))

    radius = math.sqrt(2 - 2 * cosine)
    kind = classes.schema["vector"].dataType.simpleString()
    placed = classes.select("node", "copies", F.xxhash64("label").alias("group"), "vector").mapInArrow(
        _placed(_pivots(classes), radius), f"node long, copies long, group long, vector {kind}, pivot long, near array<long>")
    cell = lambda pivot: F.xxhash64("group", F.size("vector"), pivot)
    placed = keep(placed.select("node", "copies", "vector", cell(F.col("pivot")).alias("home"), F.transform("near", cell).alias("visits")))
    links = keep(meetings(placed, "node").groupBy("task").applyInArrow(_linked(cosine), "node long, n_links long, reached long"))
    known = components(links.select(F.col("node").alias("a"), F.col("reached").alias("b")))

    counted = links.groupBy("node").agg(F.sum("n_links").alias("others"))
    of_class = classes.join(counted, "node", "left").join(known, "node", "left").select(
        "digest", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return rows.select("id", "digest").join(of_class, "digest", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding with its group of near copies of the same label."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
