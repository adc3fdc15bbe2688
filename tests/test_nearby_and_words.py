"""Nearby businesses and telling words against plain versions, on made-up rows."""

import math
import random
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from placelens.operators import nearby, words
from placelens.schemas import GROUP_FLAGS


def km(a, b):
    (lat1, lon1), (lat2, lon2) = a, b
    part = math.sin(math.radians(lat1 - lat2) / 2) ** 2 + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(math.radians(lon1 - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(part, 1)))


def spots():
    r = random.Random(2)
    rows = [("date-line-w", 10.0, -179.999, False), ("date-line-e", 10.0, 179.999, False), ("pole", 90.0, 7.0, False), ("near-pole", 89.99, -170.0, False)]
    rows += [(f"city{i:03}", 47.6 + r.gauss(0, 0.02), -122.3 + r.gauss(0, 0.02), r.random() < 0.2) for i in range(150)]
    rows += [(f"mall{i:02}", 47.0, -122.0, i % 5 == 0) for i in range(30)]
    rows += [(f"far{i:02}", r.uniform(-80, 80), r.uniform(-180, 180), False) for i in range(20)]
    return rows + [("none", None, 1.0, False), ("nan", float("nan"), 1.0, False), ("beyond", 91.0, 1.0, False)]


@pytest.mark.parametrize("crowd", [5, 200])
def test_nearest_equal_all_distances(spark, monkeypatch, crowd):
    monkeypatch.setattr(nearby, "CROWD", crowd)
    rows = spots()
    valid = [r for r in rows if r[1] is not None and abs(r[1]) <= 90]
    table = spark.createDataFrame(rows, "business_id string, latitude double, longitude double, is_permanently_closed boolean")
    found = {}
    for r in nearby.nearby_businesses(table, 4).collect():
        found.setdefault(r.business_id, {})[r.rank] = (r.nearby_id, r.distance_km)
    assert set(found) == {r[0] for r in valid}
    for key, *at, _ in valid:
        expected = sorted((km(at, r[1:3]), r[0]) for r in valid if r[0] != key and not r[3])[:4]
        assert [found[key][i + 1][0] for i in range(4)] == [name for _, name in expected], key
        assert all(abs(found[key][i + 1][1] - d) < 1e-6 for i, (d, _) in enumerate(expected))


def test_places_are_never_gathered_for_a_broadcast(spark, tmp_path):
    table = spark.createDataFrame(spots(), "business_id string, latitude double, longitude double, is_permanently_closed boolean")
    table.write.parquet(str(tmp_path / "business"))
    near = nearby.nearby_businesses(spark.read.parquet(str(tmp_path / "business")))
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()


def test_few_businesses(spark):
    ddl = "business_id string, latitude double, longitude double, is_permanently_closed boolean"
    two = spark.createDataFrame([("a", 0.0, 0.0, True), ("b", 0.0, 180.0, False)], ddl)
    assert [(r.business_id, r.nearby_id) for r in nearby.nearby_businesses(two).collect()] == [("a", "b")]
    assert nearby.nearby_businesses(two.limit(0)).count() == 0


def test_words_equal_plain_counts(spark):
    r = random.Random(5)
    vocabulary = ["Staff", "staff", "slow", "É", "é", "bad-food", "x1y", "the"]
    reviews = [(r.choice("abc"), r.choice([None, 0, 1, 2, 3, 4, 5]), r.choice([None, "", " ".join(r.choices(vocabulary, k=r.randrange(1, 6)))])) for _ in range(300)]
    flags = {"a": {"food_dining"}, "b": {"food_dining", "retail_shopping"}, "c": set()}
    category = spark.createDataFrame([(b, *(f in own for f in GROUP_FLAGS)) for b, own in flags.items()], "business_id string, " + ", ".join(f"{f} boolean" for f in GROUP_FLAGS))
    expected = set()
    for group in ("food_dining", "retail_shopping"):
        count, total = {True: Counter(), False: Counter()}, Counter()
        for business, stars, text in reviews:
            if group in flags[business] and stars in (1, 2, 4, 5) and text:
                total[stars > 3] += 1
                count[stars > 3].update({w.lower() for w in re.findall(r"[^\W\d_]+", text)})
        for side, sign in (("praise", 1), ("complaint", -1)):
            gaps = {w: (sign * (Decimal(count[True][w]) / total[True] - Decimal(count[False][w]) / total[False])).quantize(Decimal("0.000001"), ROUND_HALF_UP)
                    for w in count[True] | count[False]}
            best = sorted((-gap, w) for w, gap in gaps.items() if gap > 0)[:3]
            expected |= {(group, side, i + 1, w, count[True][w], count[False][w], -gap) for i, (gap, w) in enumerate(best)}
    table = spark.createDataFrame([(b, s, t) for b, s, t in reviews if s != 0], "business_id string, rating int, text string")
    assert {tuple(x) for x in words.review_words(table, category, 3).collect()} == expected


def test_words_are_counted_without_their_business(spark):
    """A task that counts words per business would hold almost every word of its reviews."""
    table = spark.createDataFrame([("a", 5, "good food"), ("a", 1, "bad food")], "business_id string, rating int, text string")
    category = spark.createDataFrame([("a", *[True] * len(GROUP_FLAGS))], ", ".join(["business_id string", *(f"{flag} boolean" for flag in GROUP_FLAGS)]))
    found = words.review_words(table, category)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    keys = re.findall(r"Aggregate \[([^\]]*)\]", plan)
    assert any("word#" in k for k in keys) and not any("word#" in k and "business_id#" in k for k in keys)
    assert {(r.side, r.word) for r in found.collect()} == {("praise", "good"), ("complaint", "bad")}
