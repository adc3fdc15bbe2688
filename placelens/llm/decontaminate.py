"""Find benchmark questions in documents, also with other numbers and names.

Words become a template: numbers, names of one or more capitalised words and
units turn into typed placeholders.  Windows of template words that a question
and a document share are joined by hash.  Those that stand close together in
the document are added up, so that words put in or left out between them do no
harm.  Their slots must agree: each value of the question stands for one value
in the document, and the other way round; windows that contradict the most
frequent values do not count.  A copy with "7 apples" for "3 apples" is caught,
chance likeness is not.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.llm.filters import filter_of, passes
from placelens.llm.shingles import as_bytes, range_hashes, windows, word_ranges
from placelens.llm.storage import keep

WORDS = 8
MIN_PLAIN_WORDS = 4
MIN_SHARE = 0.5
UNITS = ("mm", "cm", "km", "kg", "mg", "ml", "mph", "kmh", "miles", "meters", "metres", "feet", "inches", "pounds", "ounces", "grams",
         "litres", "liters", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "dollars", "cents", "euros", "percent", "degrees")

_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_NUMBER, _NAME, _UNIT = np.arange(3, dtype=np.uint64)
# What may stand inside a number ("1,200.50"), between the words of a name, and between words of one sentence.
_IN_NUMBER, _IN_NAME = (np.isin(np.arange(256), list(chars)) for chars in (b".,'/:", b" \t-'"))
_IN_SENTENCE = ~np.isin(np.arange(256), list(b'.!?:"\r\n'))


def _hash_of(word: str) -> np.uint64:
    return range_hashes(np.frombuffer(word.encode(), np.uint8), np.array([0]), np.array([len(word)]))[0]


_UNIT_HASHES = np.sort(np.array([_hash_of(unit) for unit in UNITS], np.uint64))


def _only(raw: np.ndarray, allowed: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which ranges hold nothing but allowed bytes."""
    others = np.append(0, np.cumsum(~allowed[raw]))
    return others[starts] == others[ends]


def template(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of a text start and end, the hash or placeholder of
    each, which are slots, and which of these have a value to compare.  A
    number with its separators is one word, and so is a run of capitalised
    words.  One that opens a sentence may be no name, so it has no value."""
    own = np.frombuffer(raw, np.uint8)
    starts, ends = word_ranges(own, _BETWEEN)
    hashes, first = range_hashes(np.frombuffer(raw.lower(), np.uint8), starts, ends), own[starts]
    number, name = (first >= ord("0")) & (first <= ord("9")), (first >= ord("A")) & (first <= ord("Z"))
    unit = np.isin(hashes, _UNIT_HASHES)
    new = np.ones(len(starts) + 1, bool)
    gaps = ends[:-1], starts[1:]
    new[1:-1] = ~(number[1:] & number[:-1] & (gaps[1] - gaps[0] == 1) & _only(own, _IN_NUMBER, *gaps)
                  | name[1:] & name[:-1] & _only(own, _IN_NAME, *gaps))
    words, slots = np.select([number, name, unit], [_NUMBER, _NAME, _UNIT], hashes), number | name | unit
    opens = np.ones(len(starts), bool)
    opens[1:] = ~_only(own, _IN_SENTENCE, *gaps)
    first = new[:-1]
    return starts[first], ends[new[1:]], words[first], slots[first], (slots & ~(name & opens))[first]


def _whole_texts(raw: bytes, lengths: Iterable[int] | None = None) -> list[tuple[int, int, int]]:
    """(place, hash, words) of a whole text, or of the first of each run of so
    many words in it.  All words count as they are, but for upper case.  A run
    of very few words, which any text may hold, must be the whole text."""
    low = np.frombuffer(raw.lower(), np.uint8)
    hashes = range_hashes(low, *word_ranges(low, _BETWEEN))
    found = []
    for n in [len(hashes)] if lengths is None else lengths:
        if n == len(hashes) > 0 or MIN_PLAIN_WORDS <= n < len(hashes):
            starts = 8 * np.arange(len(hashes) - n + 1)
            runs, places = np.unique(range_hashes(hashes.view(np.uint8), starts, starts + 8 * n).view(np.int64), return_index=True)
            found += zip(places.tolist(), runs.tolist(), [n] * len(runs))
    return found


def _template_windows(wanted: np.ndarray | None = None, lengths: Iterable[int] = ()):
    """A row for each window with enough plain words that passes the filter.
    A question without such windows is one window of all its words; documents
    are searched for those by their ``lengths``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                raw = as_bytes(text)
                starts, ends, hashes, slots, valued = template(raw)
                found = windows(hashes, WORDS).view(np.int64)
                slotted = np.concatenate([[0], np.cumsum(slots)])
                use = WORDS - (slotted[WORDS:] - slotted[:-WORDS]) >= MIN_PLAIN_WORDS
                if wanted is not None:
                    use &= passes(wanted, found)
                    whole = _whole_texts(raw, lengths) if lengths else []
                    kept = passes(wanted, np.array([run for _, run, _ in whole], np.int64))
                    rows += [(key, at, run, [], n) for (at, run, n), keep_it in zip(whole, kept) if keep_it]
                elif not use.any():
                    rows += [(key, at, run, [], n) for at, run, n in _whole_texts(raw)]
                for at in np.flatnonzero(use):
                    values = [" ".join(raw[starts[i]:ends[i]].decode("utf-8", "replace").split()) if valued[i] else None
                              for i in range(at, at + WORDS) if slots[i]]
                    rows.append((key, at, found[at], values, 0))
            yield pd.DataFrame(rows, columns=["id", "at", "window", "slots", "whole"])
    return run


def _covered(places) -> int:
    """How many words the windows at these places hold."""
    places = np.unique(np.asarray(places, np.int64))
    return int(np.minimum(np.diff(places), WORDS).sum()) + WORDS if len(places) else 0


def _compared(matched: list[dict]) -> tuple[float, int]:
    """The share of the windows whose slots agree with the most frequent
    values, and how many slot values differ."""
    values = [[(asked, told) for asked, told in zip(m["asked"], m["told"]) if asked is not None and told is not None] for m in matched]
    seen = Counter(pair for window in values for pair in window)
    there, back = {}, {}
    for asked, told in sorted(seen, key=lambda pair: (-seen[pair], pair[0] != pair[1], pair)):
        if asked not in there and told not in back:
            there[asked], back[told] = told, asked
    agree = sum(all(there.get(asked) == told for asked, told in window) for window in values)
    return agree / len(matched), sum(asked != told for asked, told in seen)


def _best_copy(places, pairs) -> tuple[float, int]:
    """The largest share of a question that one stretch of a document holds,
    and how many slot values differ there.  It is the share of words in
    matching windows, times the share of these windows whose slots agree."""
    pairs = sorted(pairs, key=lambda m: (m["at"] - m["item_at"], m["at"]))
    offsets = [m["at"] - m["item_at"] for m in pairs]
    total, reach, best = _covered(places), max(places) + WORDS - 1, (0.0, 0)
    for main, _ in Counter(offsets).most_common():
        near = pairs[bisect_left(offsets, main - reach):bisect_right(offsets, main + reach)]
        # Each window of either text counts once, at the most likely place.
        matched, asked, told = [], set(), set()
        for m in sorted(near, key=lambda m: abs(m["at"] - m["item_at"] - main)):
            if m["item_at"] not in asked and m["at"] not in told:
                matched.append(m)
                asked.add(m["item_at"])
                told.add(m["at"])
        agree, changed = _compared(matched)
        best = max(best, (_covered(list(asked)) / total * agree, -changed))
        if best == (1, 0):
            break
    return best[0], -best[1]


def _best_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        best = [_best_copy(places, pairs) for places, pairs in zip(batch["places"], batch["pairs"])]
        yield batch[["id", "item"]].assign(share=[share for share, _ in best], changed=[changed for _, changed in best])


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id",
                    text: str = "text", min_share: float = MIN_SHARE) -> DataFrame:
    """(key, item, share, changed): documents that hold at least ``min_share``
    of a question's words in matching windows of one stretch, less the part of
    the windows with contradicting slots, and how many slot values differ.

    Questions too short or too full of numbers and names for such windows match
    only word for word, and those of fewer than four words only a document that
    holds nothing else.  Keys are whole numbers; rows without one, and NULL or
    empty texts, match nothing.  Repeated rows count once."""
    side = lambda df, name: df.where(F.col(name).isNotNull()).select(F.col(name).cast("long").alias("id"), F.col(text).alias("text"))
    schema = "id long, at int, window long, slots array<string>, whole int"
    asked = keep(side(benchmark, item).mapInPandas(_template_windows(), schema).distinct())
    wanted = filter_of(asked, "window")
    lengths = [r.whole for r in asked.select("whole").where("whole > 0").distinct().collect()]
    found = side(documents, key).mapInPandas(_template_windows(wanted, lengths), schema).distinct()
    questions = asked.select(F.col("id").alias("item"), F.col("at").alias("item_at"), "window", "whole", F.col("slots").alias("asked"))
    pairs = found.withColumnRenamed("slots", "told").join(questions, ["window", "whole"]).groupBy("id", "item").agg(
        F.collect_list(F.struct("at", "item_at", "asked", "told")).alias("pairs"))
    places = asked.groupBy(F.col("id").alias("item")).agg(F.collect_set("at").alias("places"))
    # So few windows cannot hold the share, wherever they stand.
    enough = F.size(F.array_distinct("pairs.item_at")) * WORDS >= min_share * F.size("places")
    best = pairs.join(places, "item").where(enough).select("id", "item", "places", "pairs").mapInPandas(
        _best_copies, "id long, item long, share double, changed int")
    return best.where(F.col("share") >= min_share).select(F.col("id").alias(key), F.col("item").alias(item), "share", "changed")


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, with the question."""
    return benchmark_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents that hold no benchmark question.

    Rows that share a ``doc_id`` go together when one of them holds a question.
    Rows without an id cannot be told apart, so they stay, as do NULL and empty texts."""
    leaks = benchmark_leaks(documents, benchmark).select("doc_id").distinct()
    return documents.join(leaks, "doc_id", "left_anti").select(*documents.columns)
