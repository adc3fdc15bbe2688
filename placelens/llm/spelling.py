"""Spelling variants: words that differ in one letter from a much more common one.

Words are compared by their letter counts.  One edit changes these by a squared
distance of at most two, which a matrix product gives for whole blocks of words
at once; the few pairs left are then checked letter by letter.

Only words of equal length or one letter apart can be near, and an edit also
moves a word little between groups of letters.  So words live in cells by how
many letters of each group they have, and meet the words of adjacent cells only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.llm.cells import meetings, met
from placelens.llm.shingles import mixed
from placelens.llm.storage import keep

#: Letters are told apart by code point modulo LETTERS, and grouped by code point modulo GROUPS.
LETTERS, GROUPS = 32, 8
#: Word pairs compared by one matrix product.
PAIRS = 1 << 22

_LOWER = {"upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": "abcdefghijklmnopqrstuvwxyz"}
_WEIGHTS = mixed(np.arange(1, GROUPS + 1, dtype=np.uint64))


def words_of(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, word) for every run of Latin letters, with A to Z in lower case.
    NULL texts have no words."""
    lower = F.translate(F.col(text), _LOWER["upper"], _LOWER["lower"])
    return documents.select(F.col(key), F.explode(F.regexp_extract_all(lower, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and where each word starts."""
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    return points, np.concatenate(([0], np.cumsum([len(w) for w in words], dtype=np.int64)))


def _counts(points: np.ndarray, starts: np.ndarray, kinds: int) -> np.ndarray:
    row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    return np.bincount(row * kinds + points % kinds, minlength=(len(starts) - 1) * kinds).reshape(-1, kinds)


def _placed(batches):
    """Each word's cell, and the cells of words with one letter less or with a
    letter of a later group in place of one of an earlier group."""
    for batch in batches:
        held = _counts(*_letters(batch.column("word").to_pylist()), GROUPS)
        home = held.astype(np.uint64) @ _WEIGHTS
        less, more = np.triu_indices(GROUPS, 1)
        away = np.hstack([home[:, None] - _WEIGHTS, home[:, None] - _WEIGHTS[less] + _WEIGHTS[more]])
        valid = held[:, np.concatenate([np.arange(GROUPS), less])] > 0
        offsets = np.concatenate(([0], np.cumsum(valid.sum(axis=1)))).astype(np.int32)
        visits = pa.ListArray.from_arrays(pa.array(offsets), pa.array(away[valid].view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(home.view(np.int64)), visits], ["word", "n", "home", "visits"])


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by one edit; ``b`` may have one letter more."""
    size = a.shape[1]
    if b.shape[1] == size:
        return (a != b).sum(axis=1) == 1
    wall = np.zeros((len(a), 1), bool)
    ahead = np.argmin(np.hstack([a == b[:, :-1], wall]), axis=1)
    behind = np.argmin(np.hstack([(a == b[:, 1:])[:, ::-1], wall]), axis=1)
    return ahead + behind >= size


def _near(task: pa.Table) -> pa.Table:
    """How many near words each word meets, and the most common of them."""
    task = task.sort_by([("n", "descending"), ("word", "ascending")])  # so the best word has the lowest position
    points, starts = _letters(task.column("word").to_pylist())
    sizes = np.diff(starts)
    counts = _counts(points, starts, LETTERS).astype(np.float32)
    squares = (counts ** 2).sum(axis=1)
    n_near = np.zeros(task.num_rows, np.int64)
    best = np.full(task.num_rows, task.num_rows)

    def compare(left: np.ndarray, right: np.ndarray, among: bool) -> None:
        if not len(left) or not len(right):
            return
        rows = lambda at: points[starts[at][:, None] + np.arange(sizes[at[0]])]
        a_letters, b_letters = rows(left), rows(right)
        step = max(1, PAIRS // len(right))
        for first in range(0, len(left), step):
            part = left[first:first + step]
            distance = squares[part, None] + squares[right] - 2 * (counts[part] @ counts[right].T)
            a, b = np.nonzero(distance <= 2)
            if among:
                a, b = a[a + first < b], b[a + first < b]
            step_pairs = max(1, PAIRS // a_letters.shape[1])
            for k in range(0, len(a), step_pairs):
                x, y = a[k:k + step_pairs], b[k:k + step_pairs]
                found = _one_edit(a_letters[x + first], b_letters[y])
                x, y = part[x[found]], right[y[found]]
                np.add.at(n_near, np.concatenate([x, y]), 1)
                np.minimum.at(best, np.concatenate([x, y]), np.concatenate([y, x]))

    for residents, visitors, among in met(task):
        if among:
            compare(residents, residents, True)
        longer = sizes[visitors] > sizes[residents[0]]
        compare(residents, visitors[longer], False)
        compare(residents, visitors[~longer], False)
    some = np.flatnonzero(n_near)
    return pa.table({"word": task.column("word").take(some), "n_near": n_near[some],
                     "near": task.column("word").take(best[some]), "near_n": task.column("n").take(best[some])})


def _with_roots(forms: DataFrame) -> DataFrame:
    """Follow forms (word, form) to the last.  Each step doubles the distance,
    and every form is several times as common as its word, so few are needed."""
    found = keep(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not found.where("moved").isEmpty():
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = keep(found.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
    return found.select("word", "root")


def spelling_variants(words: DataFrame, min_chars: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every distinct ``word`` with at
    least ``min_chars`` code points and ``min_count`` rows (n).

    Near words differ by one inserted, deleted or replaced code point.  The form
    is the most common near word (the smallest of equals), if it is at least
    ``ratio`` (2 or more) times as common, else NULL; the root is the last form reached from
    the word.  NULL words are left out."""
    counted = keep(words.where(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    placed = keep(counted.mapInArrow(_placed, "word string, n long, home long, visits array<long>"))
    near = meetings(placed, "word").groupBy("task").applyInArrow(_near, "word string, n_near long, near string, near_n long")
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    formed = keep(counted.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n")))
    roots = _with_roots(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
