"""Plan properties the jobs rely on at scale."""

import re

import pytest

from placelens.plans import jobs
from placelens.plans.layers import Layers


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def layers(spark, sf001):
    return Layers(spark, sf001)


def test_no_python_evaluation(layers):
    for df in (layers.business, layers.review, layers.stats_monthly, layers.customer):
        plan = physical(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_lookups_are_broadcast_and_filters_pushed(layers):
    plan = physical(layers.business)
    assert "BroadcastHashJoin" in plan
    assert "PushedFilters: [IsNotNull(gmap_id)]" in plan and "PushedFilters: [IsNotNull(zip)]" in plan


def test_place_keys_read_one_column(layers):
    plan = physical(layers.stats_monthly)
    assert "ReadSchema: struct<gmap_id:string>" in plan


def test_scoring_adds_no_full_shuffle(spark, layers):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical(layers.review)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffles = re.findall(r"Exchange hashpartitioning\((\w+)#", plan)
    # Only the small lexicon is grouped; the checkpointed reviews keep their
    # review_id partitioning through scoring and the join back.
    assert "review_id" not in shuffles and "_id" not in shuffles


def test_rollups_aggregate_before_meeting_place_keys(layers):
    plan = optimized(layers.stats_monthly)
    semi = plan.index("LeftSemi")
    assert "Aggregate" in plan[semi:], "partials are aggregated below the semi join"


def test_top_n_windows_limit_before_the_shuffle(spark, sf001):
    plan = physical(jobs.recent_reviews(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_search_pages_with_a_top_k(spark, sf001):
    plan = physical(jobs.search_businesses(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_checkpoint_keeps_hash_partitioning(spark):
    from pyspark.sql import functions as F

    from placelens.config import checkpoint_partitioned
    df = spark.range(1000).select((F.col("id") % 37).alias("k"), F.col("id").alias("v")).repartition("k")
    ck = checkpoint_partitioned(df)
    assert ck._jdf.queryExecution().executedPlan().outputPartitioning().toString().startswith("hashpartitioning(k")
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    agg = ck.groupBy("k").agg(F.sum("v"))
    assert "Exchange" not in physical(agg)


def test_cluster_settings_scale_with_input():
    from placelens.config import cluster_settings
    small = cluster_settings(10 * 1024 ** 3, 64)
    large = cluster_settings(100 * 1024 ** 4, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 128
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (128 * 1024 ** 2)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_leaderboards_share_the_scored_reviews(spark, sf0001):
    assert "Relation" not in optimized(jobs.top_by_sentiment(spark, sf0001))


def test_scoring_repeats_no_step(spark, layers):
    """Repeated steps make a function that the JVM does not compile."""
    plan = optimized(layers.scorer.valence_sums(spark.createDataFrame([("1", "not good")], "review_id string, text string")))
    assert plan.count("translate(") == 3  # one for each preceding word
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit") == "8000"
