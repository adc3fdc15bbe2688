"""Fill-in-the-middle training texts.

A text is cut at two random places between words.  Its middle part moves to
the end, so that a model learns to write what belongs between two given parts.
Marks say which part follows.

Texts are handled as one array of bytes for many rows at once.  The cuts give
every part a distance to move; a running sum spreads these over the bytes, and
one indexed write puts all of them in place.  Reading with the same kind of
index brings the original back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.llm.shingles import _SPACE

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: Bytes of text handled at a time; a longer text is handled alone.
SLICE_BYTES = 4 << 20

_MARKS = np.array([list(mark.encode()) for mark in (PREFIX, SUFFIX, MIDDLE)], np.uint8)
_TYPE = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])


def _slices(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows, bytes and text bounds of slices of a column without NULLs."""
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    bounds = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1)
        yield slice(first, last), raw[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def _texts(raw: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(raw))


def _unit_ends(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where units end: a word with the white space before it, or white space
    at the end of a text.  The first entry is the start of all."""
    space = _SPACE[raw]
    ends = np.zeros(len(raw), bool)
    ends[:-1] = ~space[:-1] & space[1:]
    ends[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = True
    return np.concatenate(([0], np.flatnonzero(ends) + 1))


def _marks(raw: np.ndarray) -> np.ndarray:
    """Where marks stand."""
    at = np.flatnonzero(raw[:-2] == _MARKS[0, 0])
    return at[(raw[at + 2] == _MARKS[0, 2]) & np.isin(raw[at + 1], _MARKS[:, 1])]


def _moved(starts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` positions, the position plus the shift of the part
    it is in.  Parts follow one another and may be empty."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, np.diff(shifts, prepend=0))
    return np.cumsum(steps[:size]) + np.arange(size)


def _rearranged(raw: np.ndarray, bounds: np.ndarray, draws: np.ndarray, rate: int, suffix_first: int) -> pa.Array:
    start, end = bounds[:-1], bounds[1:]
    units = _unit_ends(raw, bounds)
    first = np.searchsorted(units, start, "right") - 1
    n = np.searchsorted(units, end, "right") - 1 - first
    cuts = np.sort(draws[:, :2] % (n[:, None] + 1), axis=1)
    low, high = units[first + cuts[:, 0]], units[first + cuts[:, 1]]

    marks = _marks(raw)
    marked = np.searchsorted(marks, start) < np.searchsorted(marks, np.maximum(end - 2, start))
    plain = (start == end) | marked | (draws[:, 2] % 100 >= rate)
    spm = ~plain & (draws[:, 3] % 100 < suffix_first)

    sizes = end - start + np.where(plain, 0, _MARKS.size)
    out_bounds = np.concatenate(([0], np.cumsum(sizes)))
    mark = np.where(plain, 0, _MARKS.shape[1])
    p, s = low - start, end - high
    # Distance of each part from the start of the output.
    to_prefix = np.where(spm, mark + s + mark, mark)
    to_suffix = np.where(spm, mark, mark + p + mark)
    to_middle = p + s + 3 * mark
    parts = np.stack([start, low, high], axis=1)
    to = np.where(plain[:, None], parts - start[:, None], np.stack([to_prefix, to_middle, to_suffix], axis=1))
    out = np.empty(out_bounds[-1], np.uint8)
    out[_moved(parts.ravel(), (out_bounds[:-1, None] + to - parts).ravel(), len(raw))] = raw
    before = (out_bounds[:-1, None] + np.stack([to_prefix, to_suffix, to_middle], axis=1))[~plain] - _MARKS.shape[1]
    out[before[:, :, None] + np.arange(_MARKS.shape[1])] = _MARKS

    chars = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    count = lambda a, b: pa.array(chars[b] - chars[a], mask=plain)
    form = pa.array(np.where(plain, PLAIN, np.where(spm, SUFFIX_FIRST, PREFIX_FIRST)).tolist(), pa.string())
    return pa.StructArray.from_arrays([pa.array(n), form, count(start, low), count(low, high), _texts(out, out_bounds)], fields=list(_TYPE))


def _restored(raw: np.ndarray, bounds: np.ndarray, forms: np.ndarray) -> pa.Array:
    start, end = bounds[:-1], bounds[1:]
    plain, spm = forms == PLAIN, forms == SUFFIX_FIRST
    marks = _marks(raw)
    found = np.searchsorted(marks, start)
    first, second, third = np.where(plain, start, marks[np.minimum(found + np.arange(3)[:, None], len(marks) - 1)] if len(marks) else start)
    size = np.where(plain, 0, _MARKS.shape[1])
    one, two = second - first - size, third - second - size
    p = np.where(spm, two, one)
    middle = np.where(plain, 0, end - third - size)
    out_bounds = np.concatenate(([0], np.cumsum(end - start - 3 * size)))
    parts = out_bounds[:-1, None] + np.stack([np.zeros_like(p), p, p + middle], axis=1)
    source = np.stack([np.where(spm, second, first), third, np.where(spm, first, second)], axis=1) + size[:, None]
    source = np.where(plain[:, None], start[:, None], source)
    return _texts(raw[_moved(parts.ravel(), (source - parts).ravel(), out_bounds[-1])], out_bounds)


def fill_in_middle(documents: DataFrame, key: str = "doc_id", text: str = "text", into: str = "infill",
                   seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Add the struct ``into``: n (units of the text), form, prefix_chars,
    middle_chars and output.

    ``rate`` percent of the texts are rearranged, and ``suffix_first`` percent
    of these begin with the suffix (form ``spm``), the others with the prefix
    (``psm``).  Form ``plain`` leaves the text as it is and has NULL lengths;
    empty texts and those that hold a mark are always plain, and NULL counts as
    empty.  Draws depend on the seed and the key alone, so rows that repeat a
    key are cut alike; a NULL key draws as an empty one.  A column that is
    already named ``into`` is replaced."""
    @F.arrow_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def rearrange(texts: pa.Array, a: pa.Array, b: pa.Array, c: pa.Array, d: pa.Array) -> pa.Array:
        draws = np.stack([x.to_numpy(zero_copy_only=False) for x in (a, b, c, d)], axis=1)
        return pa.concat_arrays([pa.array([], _TYPE)] + [
            _rearranged(raw, bounds, draws[rows], rate, suffix_first) for rows, raw, bounds in _slices(texts)])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    return documents.withColumn(into, rearrange(F.coalesce(text, F.lit("")), *draws))


def restored(output: str, form: str) -> Column:
    """The original texts of a column of outputs and one of their forms."""
    @F.arrow_udf("string")
    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        names = np.array(forms.to_pylist(), object)
        return pa.concat_arrays([pa.array([], pa.string())] + [_restored(raw, bounds, names[rows]) for rows, raw, bounds in _slices(outputs)])
    return restore(output, form)


def document_infills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How every document is rearranged, with digests of the output and of the
    text restored from it."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    digest = lambda c: F.sha2(F.col(c).cast("binary"), 256)
    return fill_in_middle(documents).select("doc_id", "infill.*").withColumn("restored", restored("output", "form")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", digest("output").alias("output_sha256"), digest("restored").alias("restored_sha256"))
