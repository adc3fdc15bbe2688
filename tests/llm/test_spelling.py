"""Spelling variants against a comparison of all pairs, on made-up words."""

import random
from collections import Counter

from placelens.llm import cells, spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(words, min_chars=7, min_count=2, ratio=10):
    n = {w: k for w, k in Counter(w for w in words if w is not None and len(w) >= min_chars).items() if k >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        if best and n[best] >= ratio * n[w]:
            form[w] = best
    def root(w):
        while w in form:
            w = form[w]
        return w
    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def varied_words():
    r = random.Random(4)
    stems = ["abcdefg", "straßen", "élégance", "aaaaaaaa", "kitchens", "ñandúes", "字字字字字字字"]
    words = ["colours"] * 2 + ["colors"] * 9 + ["colourss"] * 30 + ["colourses"] * 400 + ["x" * 3000] * 3 + ["x" * 2999] * 40 + [None, "", "short"]
    for stem in stems:
        words += [stem] * r.choice([3, 60, 700])
        for _ in range(40):
            at, letter = r.randrange(len(stem)), r.choice("abéxz")
            word = r.choice([stem[:at] + stem[at + 1:], stem[:at] + letter + stem[at:], stem[:at] + letter + stem[at + 1:]])
            words += [word] * r.choice([1, 2, 5, 55])
    return words


def rows_of(spark, words, **options):
    rows = spelling.spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int"), **options).collect()
    assert len(rows) == len({r.word for r in rows})
    return {tuple(r) for r in rows}


def test_equals_all_pairs(spark):
    words = varied_words()
    expected = brute_force(words)
    assert rows_of(spark, words) == expected
    assert any(form and form != root for _, form, root, *_ in expected)


def test_split_cells_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(cells, "TASK_ROWS", 50)
    monkeypatch.setattr(cells.meetings, "__defaults__", (5,))
    monkeypatch.setattr(spelling, "PAIRS", 40)
    words = varied_words()
    assert rows_of(spark, words) == brute_force(words)


def test_words_of_odd_texts(spark):
    texts = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "Ärger ÄRGER, don't x2y", "x")], "doc_id long, text string, word string")
    assert [r[1] for r in spelling.words_of(texts).collect()] == ["Ärger", "Ärger", "don", "t", "x", "y"]


def test_no_words(spark):
    assert rows_of(spark, []) == set()
