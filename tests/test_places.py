import json

from pyspark.sql import functions as F

from placelens.operators import places as P
from placelens.plans import jobs
from placelens.plans.sql import reference_sql
from tests.conftest import assert_matches_sql, assert_same_rows, rows_of, run_duckdb


def _json_norm(pdf, col):
    pdf[col] = pdf[col].map(lambda v: None if v is None else json.dumps(json.loads(v), sort_keys=True))
    return pdf


def _compare_business(spark, data_dir):
    df = jobs.Layers(spark, data_dir).business
    cols = df.columns
    actual = _json_norm(df.toPandas(), "hours")
    expected = _json_norm(run_duckdb(reference_sql("silver_places"), data_dir), "hours")
    assert list(expected.columns) == cols
    assert_same_rows(rows_of(actual, cols), rows_of(expected, cols))


def test_business_matches_sql(spark, sf001):
    _compare_business(spark, sf001)


def test_business_odd_rows(spark, odd):
    _compare_business(spark, odd)


def test_category_table_matches_sql(spark, sf001, odd):
    for d in (sf001, odd):
        assert_matches_sql(jobs.category_table(spark, d), reference_sql("category_table"), d)


def test_hand_worked_places(spark):
    # Made-up places and lookup rows covering the odd cases of the place rules.
    places = spark.createDataFrame([
        ("b1", "1 Pier St, Seattle, WA 98101", ["Noodle shop", "Gift shop"], [["Monday", " 9AM-9PM "]], "Open now", 5),
        ("b1", "1 Pier St, Seattle, WA 98101", ["Noodle shop", "Gift shop"], [["Monday", " 9AM-9PM "]], "Open now", 5),
        ("b2", "22 Elm Ave Kent, WA 98032-1234", None, [], "Permanently closed", 1),
        ("b3", None, [], [["Monday"]], None, 1),
        ("b4", "9 Dock Rd, Tacoma, WA 98402", ["Kite maker", " Gift shop"], [["Monday", "a"], ["Monday", "b"]], None, 1),
        (None, None, None, None, None, None),
    ], "gmap_id string, address string, category array<string>, hours array<array<string>>, state string, num_of_reviews int")
    for c, t in [("name", "string"), ("description", "string"), ("city", "string"), ("latitude", "double"),
                 ("longitude", "double"), ("avg_rating", "double"), ("price", "string"),
                 ("misc", "map<string,array<string>>"), ("url", "string")]:
        places = places.withColumn(c, F.lit(None).cast(t))
    zips = spark.createDataFrame([("98101", "Seattle", "King County", "WA"), ("98032", "Kent", "King County", "WA")],
                                 "zip string, city string, county string, state string")
    mapping = spark.createDataFrame([("Noodle shop", "Food and Dining", 0.9), ("Gift shop", "Retail and Shopping", 0.8)],
                                    "original_category string, assigned_group string, confidence_score double")
    business, category = P.build_places(places, zips, mapping)
    b = {r["business_id"]: r for r in business.collect()}
    assert set(b) == {"b1", "b2", "b3", "b4"}
    assert (b["b1"]["city"], b["b1"]["county"]) == ("seattle", "king county")
    assert b["b2"]["city"] is None and b["b4"]["county"] is None
    assert json.loads(b["b1"]["hours"]) == {"Monday": "9AM-9PM"}
    assert b["b2"]["hours"] is None and b["b3"]["hours"] == "{}"
    assert json.loads(b["b4"]["hours"]) == {"Monday": "b"}
    assert b["b2"]["is_permanently_closed"] and not b["b3"]["is_permanently_closed"]
    assert b["b1"]["new_category"] == "Food and Dining, Retail and Shopping"
    assert b["b2"]["new_category"] == "" and b["b3"]["new_category"] is None and b["b4"]["new_category"] == ""
    assert b["b2"]["original_category"] == "" and b["b4"]["original_category"] == "Kite maker,  Gift shop"
    c = {r["business_id"]: r for r in category.collect()}
    assert set(c) == {"b1", "b2", "b4"}
    assert c["b1"]["food_dining"] and c["b1"]["retail_shopping"] and not c["b1"]["health_medical"]
    assert not any(c["b4"][f] for f in ("food_dining", "retail_shopping"))
