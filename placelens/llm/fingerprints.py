"""Document fingerprints that tell how two versions differ.

A text is a set of paragraph digests, kept in an invertible Bloom lookup
table: each digest is added to three cells.  Subtracting the table of another
version leaves only the digests that differ, and cells that hold a single one
can be read off ("peeled") until all are known.  A table that is too small for
the difference fails to peel, and a larger one is tried.  The smallest table
is the text's fingerprint.

Texts are short and many, so whole groups of them are cut, added and peeled
together, with their tables side by side in one array.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.llm.shingles import as_bytes, distinct, mixed, range_hashes, word_ranges

CELLS = 24
GROWTH = 2
#: Rows are compared in groups of about so many characters; a longer row is a group of its own.
GROUP_CHARS = 1 << 19
_WORDS_PER_PARAGRAPH = 8
_CHECK = np.uint64(0xC2B2AE3D27D4EB4F)
# One odd factor for each third of a table.
_FACTORS = np.array([[0x9E3779B97F4A7C15], [0xBF58476D1CE4E5B9], [0x94D049BB133111EB]], np.uint64)
_THIRDS = np.array([[0], [1], [2]], np.uint64)
_MINUS = np.uint64(2 ** 64 - 1)


class Digests(NamedTuple):
    """The paragraph digests of several texts, one text after the other."""
    keys: np.ndarray
    sizes: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def take(self, texts: np.ndarray) -> Digests:
        """Those of the texts at these places, which may repeat."""
        sizes = self.sizes[texts]
        shift = (np.cumsum(self.sizes) - self.sizes)[texts] - (np.cumsum(sizes) - sizes)
        return Digests(self.keys[np.arange(sizes.sum()) + np.repeat(shift, sizes)], sizes)


def paragraphs(texts: Iterable[str | None]) -> Digests:
    """A distinct digest for each paragraph of each text.  Lines are cut further
    where a word's hash says so, after some eight words, because long lines
    would hide small edits.  A paragraph that comes again in its text counts
    with its repetition."""
    parts = [as_bytes(text) for text in texts]
    raw = np.frombuffer(b"\n".join(parts), np.uint8)
    starts, ends = word_ranges(raw)
    if not len(starts):
        return Digests(np.zeros(0, np.uint64), np.zeros(len(parts), np.int64))
    hashes = range_hashes(raw, starts, ends)
    lines = np.cumsum(raw == 10)[starts]
    last = np.append((hashes[:-1] % np.uint64(_WORDS_PER_PARAGRAPH) == 0) | (lines[1:] != lines[:-1]), True)
    starts = starts[np.append(True, last[:-1])]
    found = range_hashes(raw, starts, ends[last])
    owners = np.searchsorted(np.cumsum([len(part) + 1 for part in parts]), starts, "right")
    order = np.lexsort((found, owners))
    found, owners, places = found[order], owners[order], np.arange(len(found))
    repetition = places - np.maximum.accumulate(np.where(_first(owners, found), places, 0))
    return Digests(mixed(found + repetition.astype(np.uint64) * _CHECK), np.bincount(owners, minlength=len(parts)))


def _first(owners: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which entries of a sorted list differ from the one before."""
    return np.append(True, (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1]))


def _check(keys: np.ndarray) -> np.ndarray:
    return (keys ^ (keys >> np.uint64(29))) * _CHECK


def _add(cells: np.ndarray, sizes: np.ndarray, owners: np.ndarray, keys: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Add each key to one cell in each third of its owner's table, as often as
    its sign says; returns the cells."""
    thirds = (sizes // 3).astype(np.uint64)[owners]
    begin = (np.cumsum(sizes) - sizes).astype(np.uint64)[owners]
    places = (((keys * _FACTORS) >> np.uint64(32)) % thirds + _THIRDS * thirds + begin).astype(np.int64).ravel()
    for row, values in zip(cells, (signs, keys * signs, _check(keys) * signs)):
        np.add.at(row, places, np.tile(values, 3))
    return places


def tables(digests: Digests, sizes: np.ndarray) -> np.ndarray:
    """The texts' tables, side by side; rows are count, sum of keys and sum of
    key checks by cell."""
    cells = np.zeros((3, sizes.sum()), np.uint64)
    _add(cells, sizes, digests.owners, digests.keys, np.ones(len(digests.keys), np.uint64))
    return cells


def peel(cells: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Owner, key and sign of what the tables hold (1: only in the first
    version), and which tables are too small to tell."""
    rest, owner_of = cells.copy(), np.repeat(np.arange(len(sizes)), sizes)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
    touched = np.arange(len(owner_of))
    for _ in range(sizes.max()):
        count = rest[0, touched]
        single = touched[(count == 1) | (count == _MINUS)]
        signs = rest[0, single]
        keys = rest[1, single] * signs
        right = _check(keys) == rest[2, single] * signs
        if not right.any():
            break
        owners, keys, signs = owner_of[single[right]], keys[right], signs[right]
        order = np.lexsort((keys, owners))
        order = order[_first(owners[order], keys[order])]
        found.append((owners[order], keys[order], signs[order]))
        touched = distinct(_add(rest, sizes, owners[order], keys[order], signs[order] * _MINUS))
    return *map(np.concatenate, zip(*found)), np.logical_or.reduceat(rest.any(0), np.cumsum(sizes) - sizes)


def differing(a: Digests, b: Digests) -> tuple[Digests, Digests]:
    """For each pair of texts, the digests only in ``a`` and only in ``b``.

    Tables as small as the fingerprints are tried first.  Where they fail,
    their counts tell about how many digests differ, and so how large the next
    table must be."""
    pairs, sizes = np.arange(len(a.sizes)), np.full(len(a.sizes), CELLS)
    found = []
    while len(pairs):
        rest = tables(a.take(pairs), sizes) - tables(b.take(pairs), sizes)
        owners, keys, signs, failed = peel(rest, sizes)
        done = ~failed[owners]
        found.append((pairs[owners[done]], keys[done], signs[done]))
        differ = np.add.reduceat(rest[0].view(np.int64) ** 2, np.cumsum(sizes) - sizes) // 3
        pairs, sizes = pairs[failed], 3 * np.maximum(sizes * GROWTH // 3, differ * GROWTH // 3)[failed]
    if not found:
        return a, b
    owners, keys, signs = map(np.concatenate, zip(*found))
    order = np.argsort(owners, kind="stable")
    sides = [order[signs[order] == sign] for sign in (1, _MINUS)]
    return tuple(Digests(keys[side], np.bincount(owners[side], minlength=len(a.sizes))) for side in sides)


def likeness(a: Digests, b: Digests) -> np.ndarray:
    """Shared paragraphs among all of both, for each pair of texts; 1 for two
    texts without any."""
    only_a, only_b = differing(a, b)
    both = a.sizes + only_b.sizes
    return np.where(both > 0, (a.sizes - only_a.sizes) / np.maximum(both, 1), 1.0)


def fingerprints(digests: Digests) -> list[str]:
    n = len(digests.sizes)
    own = tables(digests, np.full(n, CELLS)).reshape(3, n, CELLS).transpose(1, 0, 2)
    return [base64.b64encode(cells.tobytes()).decode() for cells in own]


def _groups(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    group, chars = [], 0
    for row in rows:
        length = sum(len(text or "") for text in row)
        if group and chars + length > GROUP_CHARS:
            yield group
            group, chars = [], 0
        group.append(row)
        chars += length
    if group:
        yield group


def compare_versions(df: DataFrame, text: str, others: list[str], into: str = "versions") -> DataFrame:
    """Add a struct column ``into``: ``fingerprint`` of ``text``, and for each
    of ``others`` its ``fingerprint_<name>`` and ``likeness_<name>``.

    NULL counts as an empty text.  Each row is compared on its own; equal texts
    have equal fingerprints."""
    names = ["fingerprint"] + [f"{kind}_{name}" for name in others for kind in ("fingerprint", "likeness")]
    schema = ", ".join(f"`{name}` {'double' if name.startswith('likeness') else 'string'}" for name in names)

    @F.pandas_udf(schema)
    def compare(*texts: pd.Series) -> pd.DataFrame:
        rows = []
        for group in _groups(zip(*texts)):
            # One row's version may be the next row's text, so each text is cut once.
            number = {value: i for i, value in enumerate(dict.fromkeys(value or "" for row in group for value in row))}
            own, *versions = np.array([[number[value or ""] for value in row] for row in group]).T
            digests = paragraphs(number)
            prints = fingerprints(digests)
            columns = [[prints[i] for i in own]]
            for other in versions:
                columns += [[prints[i] for i in other], likeness(digests.take(own), digests.take(other)).tolist()]
            rows += zip(*columns)
        return pd.DataFrame(rows, columns=names)

    return df.withColumn(into, compare(*map(F.col, [text, *others])))
