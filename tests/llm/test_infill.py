"""Fill-in-the-middle texts against a plain version, on made-up texts."""

import hashlib
import random
import re

from placelens.llm import infill


def plain_version(key, text):
    """(n, form, prefix length, middle length, output) by slicing strings."""
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    a, b, c, d = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or c % 100 >= 50:
        return len(units), "plain", None, None, text
    if d % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def odd_texts():
    r = random.Random(1)
    pieces = ["a", "bc", "é", "字", "😀", " ", "\n", "\t ", " ", "<", "<P", "S>", "M>", "<P>", "long-word"]
    texts = ["".join(r.choice(pieces) for _ in range(r.choice([1, 3, 10, 40]))) for _ in range(600)]
    return [None, "", " ", "\x0b\x0c", "x", "<S>"] + texts + ["word " * 5000, None, ""]


def test_equals_plain_version_and_restores(spark, monkeypatch):
    rows = [(i, t, "own") for i, t in enumerate(odd_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    out = infill.fill_in_middle(docs).withColumn("back", infill.restored("infill.output", "infill.form")).collect()
    assert len(out) == len(rows)
    for r in out:
        assert tuple(r.infill) == plain_version(r.doc_id, r.text)
        assert r.back == (r.text or "") and r.form == "own"
    assert {r.infill.form for r in out} == {"plain", "psm", "spm"}


def test_small_slices_give_the_same():
    import numpy as np
    import pyarrow as pa
    texts = pa.array([t or "" for t in odd_texts()])[5:]
    size, infill.SLICE_BYTES = infill.SLICE_BYTES, 50
    try:
        parts = list(infill._slices(texts))
    finally:
        infill.SLICE_BYTES = size
    assert len(parts) > 50
    assert [t for _, raw, bounds in parts for t in infill._texts(np.array(raw), bounds).to_pylist()] == texts.to_pylist()


def test_no_rows_and_repeated_keys(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, infill int")
    assert infill.fill_in_middle(empty).count() == 0
    twice = spark.createDataFrame([(3, "a b c d e")] * 2 + [(None, "a b")], "doc_id long, text string")
    rows = infill.fill_in_middle(twice, rate=100).where("doc_id = 3").collect()
    assert rows[0] == rows[1] and rows[0].infill.form != "plain"
