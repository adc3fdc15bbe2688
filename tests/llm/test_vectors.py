"""Near embeddings against a comparison of all pairs, on made-up vectors."""

import numpy as np

from placelens.llm import cells, vectors


def brute_force(rows, cosine=0.98):
    def sound(label, v):
        return label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)
    def linked(a, b):
        if not sound(*a[1:]) or not sound(*b[1:]) or a[1] != b[1] or len(a[2]) != len(b[2]):
            return False
        x, y = np.array(a[2], float), np.array(b[2], float)
        return x @ y >= cosine * np.sqrt(x @ x) * np.sqrt(y @ y)
    near = {i: {j for j in range(len(rows)) if j != i and linked(rows[i], rows[j])} for i in range(len(rows))}
    out = []
    for i, row in enumerate(rows):
        seen, new = {i}, {i}
        while new:
            new = set().union(*(near[j] for j in new)) - seen
            seen |= new
        low = min(rows[j][0] for j in seen)
        out.append((row[0], len(near[i]), low, low == row[0]))
    return sorted(out)


def varied_vectors():
    r = np.random.default_rng(3)
    rows = []
    for _ in range(12):
        centre = r.normal(size=6)
        for spread in (0, 0, 0.02, 0.05, 0.1, 0.1, 0.2, 0.3):
            rows.append((int(r.integers(3)), (centre + spread * r.normal(size=6)).astype(np.float32).tolist()))
    rows += [(1, v) for v in (None, [], [0.0] * 6, [float("nan")] * 6, [float("inf")] + [1.0] * 5, [None] + [1.0] * 5, [1.0, 2.0], [2.0, 4.0], [1e30] * 6, [1e-30] * 6)]
    rows += [(None, [1.0] * 6)] * 2
    order = r.permutation(len(rows))
    return [(int(key), *row) for key, row in zip(order, rows)]


def found(spark, rows):
    table = spark.createDataFrame([(*row, 0) for row in rows], "vec_id long, label int, embedding array<float>, node int").repartition(3)
    return sorted(tuple(r) for r in vectors.near_vectors(table).collect())


def test_equals_all_pairs(spark, monkeypatch):
    rows = varied_vectors()
    expected = brute_force(rows)
    assert any(n > 3 for _, n, *_ in expected) and found(spark, rows) == expected
    monkeypatch.setattr(cells, "TASK_ROWS", 20)
    monkeypatch.setattr(cells.meetings, "__defaults__", (4,))
    monkeypatch.setattr(vectors, "PAIRS", 30)
    assert found(spark, rows) == expected


def test_visits_hold_every_near_pair():
    r = np.random.default_rng(0)
    unit = vectors._unit(r.normal(size=(400, 4)))
    home, visits = vectors._places(unit, unit[:20], 0.3)
    for a, b in np.argwhere(np.linalg.norm(unit[:, None] - unit, axis=2) <= 0.3):
        assert home[a] == home[b] or visits[a, home[b]] or visits[b, home[a]]
    assert visits.mean() < 0.3


def test_no_rows(spark):
    assert found(spark, []) == []
