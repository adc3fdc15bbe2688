"""Alerts on series of bad reviews equal a plain version, however the reviews land."""

import datetime
import json
import random

import pytest

from placelens.operators.bursts import burst_pieces, bursts
from placelens.streaming.alerts import watch_reviews
from placelens.streaming.ingest import LANDING_SCHEMA, batch_files

DAY = datetime.timedelta(days=1)
START = datetime.datetime(2021, 1, 1)


def _series(reviews, gap, least):
    """(business, first, last, number) from (business, time, rating) rows."""
    found = []
    for business in {b for b, _, _ in reviews}:
        times = sorted(t for b, t, stars in reviews if b == business and t and stars in (1, 2))
        series = []
        for t in times:
            if series and t - series[-1] > gap:
                found.append((business, series[0], series[-1], len(series)))
                series = []
            series.append(t)
        if series:
            found.append((business, series[0], series[-1], len(series)))
    return sorted(row for row in found if row[3] >= least)


def test_bursts_equal_plain_version(spark):
    rng = random.Random(7)
    times = [START + rng.randrange(400) * DAY / 2 for _ in range(600)] + [None]
    reviews = [(rng.choice("abcdef"), t, rng.choice([0, 1, 2, 3, 5, None])) for t in times]
    table = spark.createDataFrame(reviews, "business_id string, time timestamp, rating int").selectExpr("*", "month(time) AS month")
    for days, least in ((1, 2), (3, 3), (14, 3)):
        for parts in ((), ("month",)):  # pieces of one month are counted on their own
            found = bursts(burst_pieces(table.where("year(time) = 2021"), days * DAY, *parts), days * DAY, least).collect()
            assert sorted(tuple(r) for r in found) == _series(reviews, days * DAY, least)


def test_alerts_follow_late_and_corrected_reviews(spark, tmp_path):
    landing, root, checkpoint = (str(tmp_path / name) for name in ("landing", "tables", "checkpoint"))
    # Made-up reviews: (reviewer, day, stars, text).
    millis = lambda day: int((START + day * DAY).replace(tzinfo=datetime.timezone.utc).timestamp() * 1000)

    def land(number, reviews):
        lines = [json.dumps({"user_id": user, "name": user, "time": millis(day), "rating": stars, "text": text, "gmap_id": "p"}) for user, day, stars, text in reviews]
        rows = [(i, "review", f"f{number}", i, START, line) for i, line in enumerate([*lines, '{"cut'])]
        spark.createDataFrame(rows, LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        return [(r.first_time, r.last_time, r.bad_reviews) for r in watch_reviews(spark, landing, root, checkpoint).orderBy("first_time").collect()]

    day = lambda n: START + n * DAY
    first = [("a", 20, 1, "x"), ("b", 25, 2, "x"), ("c", 50, 1, "x"), ("d", 60, 1, "x")]
    assert land(1, first) == []
    assert land(2, [("e", 37, 2, "late")]) == [(day(20), day(60), 5)]           # joins two pairs, across months
    assert land(3, first) == [(day(20), day(60), 5)]                           # landed again
    assert land(4, [("e", 37, 5, "late, but mended")]) == []                   # the better rating ends it
    assert watch_reviews(spark, landing, root, checkpoint).count() == 0


@pytest.mark.parametrize("landed, files", [(0, 3), (20, 3), (25, 4), (2400, 300)])
def test_a_long_backlog_takes_no_more_merges_than_a_short_one(landed, files):
    assert batch_files(landed, least=3) == files
