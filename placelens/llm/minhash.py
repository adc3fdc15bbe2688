"""Near-duplicate documents by MinHash sketches, banding and exact checks.

Sketches are filled in rounds: each round throws every shingle of a document
into one hashed place, and places that stay empty after many rounds are filled
one by one.  So every coordinate has a value after about one pass over a long
document, and the share of equal coordinates keeps close to the similarity.
Documents that agree on a whole band of coordinates are candidates, and full
shingle sets decide.

Groups of copies can be huge, so they are never paired off.  Documents with
equal sets count once.  Every other document is first held against the most
central one of each of its bands, which joins nearly all copies.  Only bands
that still span several components go on: small ones pair by pair, large ones
as blocks of those left over against all, so that no link between components
is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.functions.sizing import broadcast_if_small
from placelens.llm.filters import filter_of, passes
from placelens.llm.graph import components
from placelens.llm.shingles import mixed, shingles
from placelens.llm.storage import keep

#: Two documents with similarity 0.8 share no band with a chance of 3 in a million.
BANDS, ROWS = 32, 5
PLACES = BANDS * ROWS
SIMILARITY_PERCENT = 80
#: Buckets up to this size are compared pair by pair, larger ones in blocks.
SMALL_BUCKET = 16
BLOCK = 200

_SEEDS = mixed(np.arange(1, 2 * PLACES + 1, dtype=np.uint64))
_EMPTY = np.uint64(2 ** 64 - 1)


def sketch(items: np.ndarray) -> np.ndarray:
    """One value per place for a set of at least one 64-bit hash.  Values of
    earlier rounds are smaller, so a later round only fills empty places."""
    places = np.full(PLACES, _EMPTY)
    first = 0
    for last in (1, 8, PLACES):
        drawn = mixed(items[None, :] ^ _SEEDS[first:last, None])
        where = ((drawn >> np.uint64(32)) * np.uint64(PLACES)) >> np.uint64(32)
        rounds = np.arange(first, last, dtype=np.uint64)[:, None] << np.uint64(48)
        np.minimum.at(places, where.ravel().astype(np.int64), (rounds | (drawn & np.uint64(2 ** 48 - 1))).ravel())
        if (places != _EMPTY).all():
            return places
        first = last
    for place in np.flatnonzero(places == _EMPTY):
        places[place] = np.uint64(PLACES + place) << np.uint64(48) | (mixed(items ^ _SEEDS[PLACES + place]) & np.uint64(2 ** 48 - 1)).min()
    return places


def bands(items: np.ndarray) -> np.ndarray:
    """A key for each band of the sketch."""
    rows = sketch(items).reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        key = mixed(key + rows[:, i])
    return key.view(np.int64)


def _sketched(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                items = shingles(text, words)
                if len(items):
                    digest = mixed(items + np.uint64(len(items))).sum(dtype=np.uint64), np.bitwise_xor.reduce(mixed(items))
                    rows.append((key, len(items), np.array(digest).tobytes(), bands(items)))
                else:
                    rows.append((key, 0, None, None))
            yield pd.DataFrame(rows, columns=["id", "n_shingles", "digest", "bands"])
    return run


def _sets(words: int, wanted: np.ndarray):
    """Shingle sets of the documents that a fixed-size filter lets through."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch[passes(wanted, batch["id"].to_numpy())]
            items = [shingles(t, words).view(np.int64) for t in own["text"]]
            yield pd.DataFrame({"node": own["id"].to_numpy(), "items": pd.Series(items, dtype=object)})
    return run


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("items").alias(f"of_{name}"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(
        100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)).select("a", "b")


def _shared(classes: DataFrame) -> DataFrame:
    """(key, node) for the bands that at least two nodes share, with how many
    share them."""
    placed = classes.select("node", F.explode("bands").alias("key"))
    return placed.join(placed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key")


def _led(buckets: DataFrame) -> DataFrame:
    """Add each bucket's leader: the node that meets most others in its
    bands.  In a group of copies that is one close to their common origin."""
    met = buckets.groupBy("node").agg(F.sum(F.col("n") - 1).alias("met"))
    leaders = buckets.join(met, "node").groupBy("key").agg(F.min(F.struct(-F.col("met"), "node")).alias("best"))
    return buckets.join(leaders.select("key", F.col("best.node").alias("leader")), "key")


def _across(buckets: DataFrame, known: DataFrame) -> DataFrame:
    """Buckets that still span several components, with each node's component."""
    placed = buckets.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return placed.join(several.select("key"), "key", "left_semi")


def _compared(percent: int):
    """Links between rows that ask and all rows of one pair of blocks, one for
    each asking row and component it reaches."""
    def run(block: pd.DataFrame) -> pd.DataFrame:
        sizes = block["items"].map(len).to_numpy()
        _, item = np.unique(np.concatenate(block["items"].to_numpy()), return_inverse=True)
        row = np.repeat(np.arange(len(block)), sizes)
        both = np.zeros((len(block), len(block)), np.float32)
        order = np.argsort(item, kind="stable")
        item, row = item[order], row[order]
        for first in range(0, item[-1] + 1, 4096):
            a, b = np.searchsorted(item, (first, first + 4096))
            holds = np.zeros((len(block), 4096), np.float32)
            holds[row[a:b], item[a:b] - first] = 1
            both += holds @ holds.T
        component, node, asks = (block[c].to_numpy() for c in ("component", "node", "asks"))
        linked = (100 * both >= percent * (sizes[:, None] + sizes - both)) & asks[:, None] & (component[:, None] != component)
        a, b = np.nonzero(linked)
        found = pd.DataFrame({"a": node[a], "b": node[b], "to": component[b]})
        return found.drop_duplicates(["a", "to"])[["a", "b"]]
    return run


def _links_in_large(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All links across components within large buckets.  Buckets with one
    leader count as one group.  Nodes outside its largest component ask, in
    blocks, all of its nodes."""
    members = buckets.select("leader", "node", "component").distinct()
    counts = members.groupBy("leader", "component").agg(F.count("*").alias("n")).groupBy("leader").agg(
        F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("total"))
    block = lambda size: F.ceil(size / BLOCK).cast("int")
    rows = members.join(counts, "leader").join(sets, "node").select(
        "leader", "node", "component", "items", (F.col("component") != F.col("main.component")).alias("asks"),
        block(F.col("total") - F.col("main.n")).alias("ask_blocks"), block(F.col("total")).alias("all_blocks"))
    place = lambda blocks: F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    asking = rows.where("asks").withColumns({"i": place("ask_blocks"), "j": every("all_blocks")})
    asked = rows.withColumn("asks", F.lit(False)).withColumns({"j": place("all_blocks"), "i": every("ask_blocks")})
    return asking.unionByName(asked).select("leader", "i", "j", "node", "component", "items", "asks").groupBy(
        "leader", "i", "j").applyInPandas(_compared(percent), "a long, b long")


def _ordered(a: F.Column, b: F.Column) -> list[F.Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 2,
                    percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """(key, n_shingles, component_id, kept): the component is the smallest
    key that links of at least ``percent`` similarity reach.

    Keys are whole numbers; rows without one are left out.  NULL and empty
    texts and texts of white space have no shingles and no links.  Rows that
    repeat a key with its text stay in the result and share its component."""
    texts = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = keep(texts.mapInPandas(_sketched(words), "id long, n_shingles long, digest binary, bands array<long>"))
    own = sketches.where("digest IS NOT NULL")
    classes = keep(own.groupBy("digest").agg(F.min("id").alias("node"), F.min_by("bands", "id").alias("bands")))

    buckets = keep(_led(keep(_shared(classes))))
    nodes = buckets.select("node").distinct()
    sets = keep(texts.mapInPandas(_sets(words, filter_of(nodes, "node")), "node long, items array<long>").join(
        nodes, "node", "left_semi").dropDuplicates(["node"]))

    stars = buckets.where("node != leader").select(*_ordered(F.col("node"), F.col("leader"))).distinct()
    links = keep(_similar(stars, sets, percent))
    left = keep(_across(buckets, keep(components(links))))
    small = left.where(F.col("n") <= SMALL_BUCKET)
    other = small.select("key", F.col("node").alias("other"), F.col("component").alias("other_component"))
    pairs = small.join(other, "key").where(F.col("component") < F.col("other_component")).select(*_ordered(F.col("node"), F.col("other")))
    more = keep(_similar(pairs.distinct().join(stars, ["a", "b"], "left_anti"), sets, percent).union(
        _links_in_large(left.where(F.col("n") > SMALL_BUCKET), sets, percent)))
    known = components(links.union(more))

    of_class = classes.select("digest", "node").join(known, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    return sketches.join(of_class, "digest", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of near copies, on pairs of words."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def drop_near_duplicates(documents: DataFrame, words: int = 5) -> DataFrame:
    """Keep one document of each group of near copies, the one with the
    smallest ``doc_id``.

    Documents without an id, or with one that other rows have too, are told
    apart by id and text and count as larger than all others; of equal ones
    one row stays.  Texts without words are never copies of others."""
    counts = documents.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id", F.lit(True).alias("_repeated"))
    marked = documents.join(broadcast_if_small(counts), "doc_id", "left").withColumn("_repeated", F.col("_repeated").isNotNull() | F.col("doc_id").isNull())
    late = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 62))
    keyed = marked.withColumn("_row", F.when(F.col("_repeated"), late).otherwise(F.col("doc_id").cast("long")))
    dropped = near_duplicates(keyed, "_row", words=words).where("NOT kept").select("_row").distinct()
    kept = keyed.join(dropped, "_row", "left_anti")
    return kept.where("NOT _repeated").union(kept.where("_repeated").dropDuplicates(["_row"])).select(*documents.columns)
