"""Review cleaning, dedup, scoring fallbacks and rollups on hand-built rows,
plus rollup laws on the sample tables."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from placelens.operators import quality as Q
from placelens.operators import reviews as R
from placelens.operators import rollups as U
from placelens.operators.sentiment import RatingScorer, score_reviews
from placelens.plans import jobs

REVIEW_DDL = ("user_id string, name string, time bigint, rating int, text string, gmap_id string, "
              "resp struct<time:bigint,text:string>")


@pytest.fixture(scope="module")
def hand_reviews(spark):
    # Made-up reviews: repeats, blank text, a reply without time, a NULL key.
    return spark.createDataFrame([
        ("u1", "A", 1609459200000, 5, None, "b1", (1609464600000, "thanks")),
        ("u1", "A", 1609459200000, 5, None, "b1", (1609464600000, "thanks")),
        ("u2", "B", 1612137599999, 2, " \n\t", "b1", None),
        ("u3", "C", 1612137600000, 3, "", "b1", (None, None)),
        ("u4", None, 1640995200000, None, None, "b1", None),
        (None, "E", 1609459200000, 4, None, "b1", None),
        ("u1", "a", 1609459200000, 4, None, "b9", None),
    ], REVIEW_DDL)


def test_hand_worked_reviews(spark, hand_reviews):
    rows = score_reviews(R.review_rows(hand_reviews), RatingScorer())
    got = {(r["business_id"], r["customer_id"]): r for r in rows.collect()}
    assert len(got) == 5
    r1 = got[("b1", "u1")]
    assert r1["review_id"] == "f82ec517d3cd6ced5ae506cf5fdf1186"
    assert r1["sentiment_score"] == 1.0 and r1["sentiment_label"] == "positive"
    assert r1["response_latency_hrs"] == pytest.approx(1.5)
    assert got[("b1", "u2")]["text"] == "" and got[("b1", "u2")]["sentiment_score"] == 0.25
    assert got[("b1", "u3")]["has_response"] and got[("b1", "u3")]["response_latency_hrs"] is None
    assert got[("b1", "u4")]["sentiment_score"] is None and got[("b1", "u4")]["sentiment_label"] == "neutral"

    business = spark.createDataFrame([("b1",)], "business_id string")
    routed = Q.route_reviews(rows, business)
    rejected = Q.rejected_reviews(routed).collect()
    assert [(r["business_id"], r["reasons"]) for r in rejected] == [("b9", ["orphan_business"])]
    accepted = U.with_calendar(Q.accepted_reviews(routed))
    monthly = {(r["year"], r["month"]): r for r in U.monthly_stats(accepted).collect()}
    jan = monthly[(2021, 1)]
    assert (jan["total_reviews"], jan["positive_count"], jan["negative_count"]) == (2, 1, 1)
    assert jan["positive_pct"] == Decimal("50.00") and jan["avg_sentiment"] == Decimal("0.6250")
    assert monthly[(2022, 1)]["avg_sentiment"] is None
    yearly = {r["year"]: r for r in U.yearly_stats(accepted).collect()}
    assert yearly[2021]["positive_pct"] == Decimal("33.33") and yearly[2021]["avg_sentiment"] == Decimal("0.5833")
    total = U.total_stats(accepted).collect()[0]
    assert (total["total_reviews"], total["neutral_count"]) == (4, 2)
    assert str(total["first_review_date"]) == "2021-01-01" and str(total["last_review_date"]) == "2022-01-01"


def test_text_cleaning(spark):
    # Made-up text with NUL, CRLF, TAB, inner runs and wide spaces.
    df = spark.createDataFrame([("  a\x00b\r\nc\td  e 　",), (None,)], "text string")
    out = [r[0] for r in df.select(R.clean_review_text("text")).collect()]
    assert out == ["ab c d  e", ""]


def test_customer_latest_name(spark, hand_reviews):
    # Made-up extra rows of u1 at the same time with other names.
    more = hand_reviews.unionByName(spark.createDataFrame(
        [("u1", None, 1609459200000, 1, None, "b2", None), ("u1", "Z", 1609459200000, 1, None, "b3", None)],
        REVIEW_DDL))
    got = {r["customer_id"]: r["name"] for r in R.customer_table(more).collect()}
    assert got["u1"] == "a" or got["u1"] == "Z"
    assert got["u1"] == max(["A", "a", "Z"])
    assert got["u4"] is None and None not in got


def test_rollups_agree_across_grains(spark, sf001):
    layers = jobs.Layers(spark, sf001)
    assert jobs.rollup_consistency(spark, sf001).count() == 0
    grains = U.all_stats(layers.accepted)
    month = grains.where("grain = 'month'").drop("grain")
    assert month.exceptAll(layers.stats_monthly).count() == 0
    assert layers.stats_monthly.exceptAll(month).count() == 0
    year = grains.where("grain = 'year'").drop("grain", "month")
    assert year.exceptAll(layers.stats_yearly).count() == 0
    total = grains.where("grain = 'total'").drop("grain", "year", "month")
    assert total.exceptAll(layers.stats_total.drop("first_review_date", "last_review_date")).count() == 0


def test_all_stats_requires_columns(spark):
    df = spark.createDataFrame([("b", 0.5)], "business_id string, sentiment_score double")
    with pytest.raises(ValueError):
        U.all_stats(df)


def test_approximate_rollups_are_close(spark, sf001):
    layers = jobs.Layers(spark, sf001)
    approx = U.distinct_reviewers(layers.accepted)
    exact = layers.accepted.groupBy("business_id", "year").agg(F.count_distinct("customer_id").alias("n"))
    joined = approx.join(exact, ["business_id", "year"]).collect()
    within = sum(1 for r in joined if abs(r["distinct_reviewers"] - r["n"]) <= 0.1 * r["n"])
    assert within >= 0.95 * len(joined)


def test_latency_percentiles_keep_their_rank(spark):
    """Skewed latencies of many businesses in two counties, one of them unnamed."""
    rows = spark.range(60_000).selectExpr(
        "concat('b', if(id % 3 = 0, 0, id % 50)) AS business_id", "timestamp_seconds(1500000000 + id * 1000) AS time",
        "if(id % 11 = 0, NULL, pow(pmod(hash(id), 1000) / 100.0, 3) - 5) AS response_latency_hrs")
    business = spark.range(50).selectExpr("concat('b', id) AS business_id", "if(id % 2 = 0, 'Kings', NULL) AS county")
    exact = {}
    for r in U.with_calendar(rows).join(business, "business_id").where("response_latency_hrs IS NOT NULL").collect():
        exact.setdefault((r.county, r.year), []).append(r.response_latency_hrs)
    got = U.latency_percentiles(rows, business)
    assert got.limit(0).count() == 0 and U.latency_percentiles(rows.limit(0), business).count() == 0
    found = {(r.county, r.year): r for r in got.collect()}
    assert found.keys() == exact.keys()
    for key, values in exact.items():
        r, n = found[key], len(values)
        assert r.replies == n
        for share, value in ((0.5, r.p50_hrs), (0.9, r.p90_hrs)):
            below, up_to = sum(v < value for v in values), sum(v <= value for v in values)
            assert value in values and below - 0.01 * n - 1 <= share * n <= up_to + 0.01 * n + 1


def test_reviews_meet_no_join_before_their_latencies_are_summed(spark, sf0001):
    plan = jobs.approx_latency_percentiles(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("kll_sketch_agg_double", 1)
    assert "Join" in above and "Join" not in below.split("Relation")[0]


def test_every_reviewer_of_a_busy_business_is_counted(spark):
    # Made-up reviewers, each with two reviews in one year.
    rows = spark.range(10_000).selectExpr("'busy' AS business_id", "concat('c', id % 5000) AS customer_id", "timestamp'2020-03-01 10:00:00' AS time")
    assert [tuple(r) for r in U.distinct_reviewers(rows).collect()] == [("busy", 2020, 5000)]
