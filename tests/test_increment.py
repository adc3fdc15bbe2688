"""Gold tables kept up to date equal a full rebuild.  All rows are made up for the tests."""

import datetime as dt
import json
import os

from placelens.operators.sentiment import RatingScorer
from placelens.plans import upsert
from placelens.schemas import GOLD_TABLES, PLACE_FEED_SCHEMA, REVIEW_FEED_SCHEMA
from placelens.sources.tables import read_table
from placelens.streaming.ingest import LANDING_SCHEMA

JAN, FEB = 1_609_459_200_000, 1_612_137_600_000


def place(key, category, reviews=1, state=None):
    return {"gmap_id": key, "name": key, "address": "1 A St, B, WA 98101", "category": category, "num_of_reviews": reviews, "state": state}


def review(user, key, time, rating, name="N", text="fine"):
    return {"user_id": user, "name": name, "time": time, "rating": rating, "text": text, "gmap_id": key}


def frames(spark, places, reviews):
    row = lambda schema, values: tuple(values.get(f.name) for f in schema.fields)
    return (spark.createDataFrame([row(PLACE_FEED_SCHEMA, p) for p in places], PLACE_FEED_SCHEMA).withColumnRenamed("MISC", "misc"),
            spark.createDataFrame([row(REVIEW_FEED_SCHEMA, r) for r in reviews], REVIEW_FEED_SCHEMA))


PLACES = [place("a", ["Cafe"]), place("a", ["Cafe", "Garage"], 5), place("b", ["Garage"])]
REVIEWS = [review("u1", "a", JAN, 5), review("u2", "later", JAN, 4), review("u2", "b", FEB, 1), review("u3", "b", JAN, 0)]
#: What each landing brings.  The second brings the place of an early review, the third restates rows.
LANDINGS = [
    [("review", review("u4", "later", FEB, 2)), ("review", review("u1", "a", JAN, 3, text="fine, but")), ("place", place("b", ["Cafe"]))],
    [("place", place("later", ["Cafe"])), ("review", {"user_id": 7}), ("place", place("b", [], state="Permanently closed"))],
    [("review", review("u2", "b", FEB, 6, name="New", text="worse than that")), ("place", place("a", ["Garage"])), ("review", review("u5", "never", JAN, 5))],
]


def landed(spark):
    rows, out = 0, []
    for day, landing in enumerate(LANDINGS):
        lines = []
        for feed, value in landing:
            rows += 1
            lines.append((rows, feed, f"{feed}s/{day}", rows, dt.datetime(2021, 11, 1 + day), json.dumps(value)))
        out.append(lines)
    return [spark.createDataFrame(lines, LANDING_SCHEMA) for lines in out]


def gold(spark, root):
    drop = lambda df: df.drop("bucket", *([] if "avg_sentiment" in df.columns else ["year", "month"]))
    return {name: sorted(map(str, drop(read_table(spark, os.path.join(root, "gold", name))).collect())) for name in (*GOLD_TABLES, "review_rejects")}


def test_a_merge_reads_and_scores_only_what_it_touches(spark, tmp_path):
    seen = []

    class Noting(RatingScorer):
        def score(self, rows):
            seen.append(rows.count())
            return super().score(rows)
    _, reviews = frames(spark, [], [review(f"u{i}", f"p{i}", JAN if i % 2 else FEB, 3) for i in range(40)])
    upsert.init_review_state(spark, reviews, str(tmp_path), Noting(), buckets=4)
    untouched = lambda: {f: os.path.getmtime(f) for part in os.walk(f"{tmp_path}/review") for f in [os.path.join(part[0], x) for x in part[2]]}
    before = untouched()
    parts = upsert.merge_reviews(spark, str(tmp_path), reviews.where("user_id = 'u1'").union(frames(spark, [], [review("new", "p1", JAN, 1)])[1]), Noting())
    assert parts.count() == 1 and seen == [40, 1]
    after = untouched()
    assert len({os.path.dirname(f) for f in set(before) ^ set(after) if "year=" in f}) == 1
    assert upsert.read_silver(spark, str(tmp_path)).count() == 41


def test_a_year_of_reviews_is_one_partition(spark, tmp_path):
    _, reviews = frames(spark, [], [review(f"u{i}", "p", JAN + i * (FEB - JAN), 3) for i in range(10)])
    upsert.init_review_state(spark, reviews, str(tmp_path), RatingScorer())
    for name in ("review", "review_state"):
        assert [f for f in os.listdir(f"{tmp_path}/{name}") if "=" in f] == ["year=2021"]
        assert [f for f in os.listdir(f"{tmp_path}/{name}/year=2021") if "=" in f] == ["bucket=0"]
    assert upsert.read_silver(spark, str(tmp_path)).count() == 10
