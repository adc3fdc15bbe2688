"""Results do not depend on the path, on earlier runs or on odd single rows.

All rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from placelens.functions.json import json_object
from placelens.operators import profiling, quality, search
from placelens.operators.reviews import review_rows
from placelens.operators.rollups import monthly_stats
from placelens.operators.sentiment import RatingScorer, score_reviews
from placelens.plans.layers import Layers
from placelens.schemas import REVIEW_FEED_SCHEMA
from placelens.sources.feeds import feed_validity
from placelens.sources.tables import read_table, write_table

MAY_2020, JUNE_2020 = 1_588_334_400_000, 1_591_012_800_000


def reviews(spark, *rows):
    return spark.createDataFrame([(f"u{i}", "n", time, rating, text, "p", None) for i, (time, rating, text) in enumerate(rows)], REVIEW_FEED_SCHEMA)


def test_scores_do_not_depend_on_the_kind_of_path(spark, sf0001):
    labels = lambda folder: sorted(map(tuple, Layers(spark, folder).review.groupBy("sentiment_label").count().collect()))
    assert labels(sf0001) == labels("file://" + os.path.realpath(sf0001))


def test_rating_scorer_scores_rows_with_text(spark):
    scored = score_reviews(review_rows(reviews(spark, (MAY_2020, 5, "fine"), (MAY_2020, 50, None))), RatingScorer())
    assert sorted(r.sentiment_score for r in scored.collect()) == [1.0, 12.25]
    assert monthly_stats(scored).first().total_reviews == 2


def test_a_full_rebuild_leaves_no_old_partition(spark, tmp_path):
    path = f"{tmp_path}/t"
    write_table(spark.createDataFrame([(1, 5), (2, 6)], "a int, month int"), path, partition_by=["month"])
    write_table(spark.createDataFrame([(3, 6)], "a int, month int"), path, partition_by=["month"])
    assert [tuple(r) for r in read_table(spark, path).collect()] == [(3, 6)]


def test_a_time_out_of_range_is_rejected(spark):
    rows = review_rows(reviews(spark, (9_223_372_036_854_775_000, 5, None), (JUNE_2020, 5, None)))
    routed = quality.route_reviews(rows, spark.createDataFrame([("p",)], "business_id string"))
    assert [r.reasons for r in quality.rejected_reviews(routed).collect()] == [["time_range"]]


@pytest.mark.parametrize("feed, line, valid", [
    ("review", '{"name":"x","rating":5,"pics":[1]}', True),
    ("review", '{"name":7}', False), ("review", '{"name":{}}', False), ("review", '{"rating":"5"}', False),
    ("review", "{'name':'x'}", False), ("review", '{"name":"x"} x', False), ("review", '{"name":"x"}{"a":1}', False),
    ("review", '{"name":"x"},"b":2', False), ("review", '{"name":"x"},{"a":1}', False), ("review", '{"name":"x"},0]', False),
    ("review", '{"rating":99999999999}', False),
    ("review", '{"resp":{"time":1,"text":null}}', True), ("review", '{"resp":{"time":"1"}}', False),
    ("place", '{"category":["a",null],"latitude":1,"MISC":{"a b":["x"]},"hours":[["Monday","9AM"]]}', True),
    ("place", '{"category":[1,2]}', False), ("place", '{"latitude":"NaN"}', False), ("place", '{"MISC":{"a":"x"}}', False)])
def test_lines_must_hold_the_declared_types(spark, feed, line, valid):
    lines = spark.createDataFrame([(1, feed, "f", 1, None, line)], "line_id long, feed string, file_name string, line_no long, landed_at timestamp, line string")
    assert feed_validity(lines).first().is_valid is valid


def test_repeated_keys_are_one_object(spark):
    lines = spark.createDataFrame([('{"a":1,"a":2}',), ('{"a":1} x',), ("[1]",), (None,)], "line string")
    assert lines.where(json_object(F.col("line")).isNotNull()).count() == 1


def test_backslash_in_a_name_search(spark):
    business = spark.createDataFrame([("a\\b",), ("ab",), ("a\\",)], "name string")
    found = lambda text: sorted(r.name for r in search.match_name(business, text).collect())
    assert found("a\\b") == ["a\\b"] and found("a\\") == ["a\\", "a\\b"] and found("a%b") == ["a\\b", "ab"]


def test_sections_without_values_stay_in_the_catalog(spark):
    places = spark.createDataFrame([({"Offers": [" "], "Service": ["Takeout"]},)], "misc map<string,array<string>>")
    assert {r.section: r.value_count for r in profiling.attribute_catalog(places).collect()} == {"Offers": 0, "Service": 1}


def test_a_line_is_parsed_once_for_each_check(spark):
    # A made-up line; what counts is how often the plan reads it.
    lines = spark.createDataFrame([(1, "review", "a", 1, None, '{"rating": 5}')],
                                  "line_id long, feed string, file_name string, line_no long, landed_at timestamp, line string")
    plan = feed_validity(lines)._jdf.queryExecution().analyzed().toString()
    assert 0 < plan.count("parse_json") <= 4
