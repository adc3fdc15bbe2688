"""Hashed word shingles of a text, computed on whole arrays."""

from __future__ import annotations

import functools

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_ODD = [np.uint64(c) for c in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)]
# White space that separates words: blank, tab, line feed, vertical tab, form feed and carriage return.
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(31))) * _ODD[0]
    x = (x ^ (x >> np.uint64(27))) * _ODD[1]
    return x ^ (x >> np.uint64(33))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; on whole numbers much faster than ``np.unique``, which hashes them."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2 ** 64."""
    powers = np.full((2, size), np.uint64(_BASE))
    powers[1] = pow(_BASE, -1, 1 << 64)
    powers[:, 0] = 1
    return tuple(np.cumprod(powers, axis=1, dtype=np.uint64))


_size = 1 << 16


def range_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range of ``raw``, wherever it stands."""
    global _size
    while len(raw) >= _size:
        _size *= 2
    up, down = _powers(_size)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[:len(raw)], dtype=np.uint64, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def as_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def word_ranges(raw: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that are not ``between`` words."""
    in_word = np.zeros(len(raw) + 2, bool)
    in_word[1:-1] = ~between[raw]
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash per word; A-Z count as a-z."""
    raw = np.frombuffer(as_bytes(text).lower(), np.uint8)
    return range_hashes(raw, *word_ranges(raw))


def windows(hashes: np.ndarray, words: int) -> np.ndarray:
    """A hash of each run of so many words."""
    n = len(hashes) - words + 1
    joined = np.full(max(n, 0), words, np.uint64)
    for i in range(words if n > 0 else 0):
        joined = mixed(joined + hashes[i:i + n])
    return joined


def shingles(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct shingles of so many words.  A shorter text is one
    shingle, one without words has none."""
    hashes = word_hashes(text)
    return distinct(windows(hashes, min(words, len(hashes)))) if len(hashes) else hashes
