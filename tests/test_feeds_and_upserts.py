"""Feed parsing, landing, manifests, merges, removal and streaming."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from placelens.operators import reviews as R
from placelens.operators.quality import row_accepted
from placelens.operators.rollups import monthly_stats, total_stats, yearly_stats
from placelens.operators.sentiment import RatingScorer
from placelens.plans import upsert as UP
from placelens.sources import feeds as FD
from placelens.sources import landing as LD
from placelens.sources.tables import read_table
from placelens.streaming.ingest import LANDING_SCHEMA, ingest_reviews

T0 = dt.datetime(2021, 11, 2, 12, 0, 0)


def _lines(spark, rows):
    return spark.createDataFrame(rows, LANDING_SCHEMA)


# Made-up landed lines: valid, type-broken, truncated, blank, extra fields.
LINES = [
    (1, "review", "r/a.json", 1, T0, '{"user_id":"u1","time":1609459200000,"rating":5,"gmap_id":"g1"}'),
    (2, "review", "r/a.json", 2, T0, '{"user_id":"u2","time":1609459200000,"rating":"x","gmap_id":"g1"}'),
    (3, "review", "r/a.json", 3, T0, '{"user_id":"u3","time":1609459200000,"rating":4.5,"gmap_id":"g1"}'),
    (4, "review", "r/a.json", 4, T0, '{"user_id":"u4","time":16094'),
    (5, "review", "r/a.json", 5, T0, "   "),
    (6, "review", "r/a.json", 6, T0, '{"user_id":"u6","time":1609459200000,"rating":3,"gmap_id":"g1","pics":[{"url":["x"]}],"extra":1}'),
    (7, "place", "p/a.json", 1, T0, '{"gmap_id":"g1","hours":[["Monday","9-5"],"Tuesday"]}'),
    (8, "place", "p/a.json", 2, T0, '{"gmap_id":"g2","MISC":{"Service options":"Takeout"}}'),
    (9, "place", "p/a.json", 3, T0, '{"gmap_id":"g3","MISC":{"Service options":["Takeout"]},"num_of_reviews":3}'),
]


def test_feed_validity(spark):
    got = {r["line_id"]: r["is_valid"] for r in FD.feed_validity(_lines(spark, LINES)).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False, 6: True, 7: False, 8: False, 9: True}
    parsed = FD.parse_feed_lines(_lines(spark, LINES))
    # The number of valid rows does not depend on the columns read later.
    assert FD.valid_reviews(parsed).select("user_id").count() == FD.valid_reviews(parsed).count() == 2
    found = {r.line_id: (r.reason, r.fields) for r in FD.quarantine(parsed).collect()}
    assert found == {2: ("wrong_type", ["rating"]), 3: ("wrong_type", ["rating"]), 4: ("not_object", []), 5: ("blank", []),
                     7: ("wrong_type", ["hours"]), 8: ("wrong_type", ["MISC"])}


def test_read_feed_keeps_valid_lines(spark, tmp_path):
    from placelens.sources.tables import write_report
    # Made-up place lines; the second has another member after the object.
    lines = ['{"gmap_id":"a","MISC":{"Offers":["Takeout"]}}', '{"gmap_id":"b","time":1},"b":2', "", '{"gmap_id":"c","num_of_reviews":"3"}']
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{tmp_path}/places")
    rows = FD.read_feed(spark, f"{tmp_path}/places", "place").collect()
    assert [(r.gmap_id, r.misc) for r in rows] == [("a", {"Offers": ["Takeout"]})]
    write_report(spark.createDataFrame([(1, "x")], "n int, s string"), f"{tmp_path}/report")
    assert [tuple(r) for r in spark.read.json(f"{tmp_path}/report").collect()] == [(1, "x")]


def test_landing_laws(spark):
    # Made-up lines of assorted lengths, one longer than the target.
    text = ["x" * n for n in (10, 200, 5, 3000, 40, 40, 40, 1)] * 20
    lines = spark.createDataFrame([(t,) for t in text], "line string").repartition(3)
    dst = tempfile.mkdtemp(prefix="landing-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    files = LD.land_feed(lines, os.path.join(dst, "out"), target_bytes=1000).collect()
    assert sum(f["line_count"] for f in files) == len(text)
    assert sum(f["bytes"] for f in files) == sum(len(t) + 1 for t in text)
    for f in files:
        assert f["bytes"] <= 1000 or f["line_count"] == 1
    back = spark.read.text(os.path.join(dst, "out")).groupBy("value").count()
    want = spark.createDataFrame([(t,) for t in text], "value string").groupBy("value").count()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_manifest_keeps_latest_landing(spark):
    rows = LINES + [(10, "review", "r/a.json", 1, T0 + dt.timedelta(days=1), "é")]
    got = {r["file_name"]: r for r in LD.landing_manifest(_lines(spark, rows)).collect()}
    assert got["r/a.json"]["line_count"] == 1 and got["r/a.json"]["bytes"] == 3
    assert got["p/a.json"]["line_count"] == 3


REVIEW_DDL = ("user_id string, name string, time bigint, rating int, text string, gmap_id string, "
              "resp struct<time:bigint,text:string>")


def test_review_merge_is_a_batch_rebuild_and_idempotent(spark):
    root = tempfile.mkdtemp(prefix="merge-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    # Made-up reviews: an old base and new lines that re-scrape one review.
    base = spark.createDataFrame([
        ("u1", "A", 1609459200000, 3, "ok", "g1", None),
        ("u2", "B", 1300000000000, 1, "bad", "g1", None),
    ], REVIEW_DDL)
    new = spark.createDataFrame([
        ("u1", "A", 1609459200000, 4, "ok then", "g1", (1609460000000, "thanks")),
        ("u3", "C", 1100000000000, 5, "late one", "g2", None),
    ], REVIEW_DDL)
    scorer = RatingScorer()
    UP.init_review_state(spark, base, root, scorer)
    UP.merge_reviews(spark, root, new, scorer)
    merged = UP.read_silver(spark, root)
    batch = R.review_rows(base.unionByName(new)).select("review_id", "rating", "text", "has_response")
    assert merged.select(*batch.columns).exceptAll(batch).count() == 0
    assert batch.exceptAll(merged.select(*batch.columns)).count() == 0
    before = sorted(tuple(r) for r in merged.collect())
    UP.merge_reviews(spark, root, new, scorer)
    again = sorted(tuple(r) for r in UP.read_silver(spark, root).collect())
    assert again == before


def test_rollups_after_a_merge_equal_a_rebuild(spark):
    root = tempfile.mkdtemp(prefix="rollups-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    # Made-up reviews.  The second one is scraped again with a rating that is not accepted, so its month and year lose their only review.
    base = spark.createDataFrame([
        ("u1", "A", 1609459200000, 3, "ok", "g1", None),
        ("u2", "B", 1300000000000, 1, "bad", "g1", None),
        ("u3", "C", 1612137600000, 5, "fine", "g2", None),
    ], REVIEW_DDL)
    new = spark.createDataFrame([
        ("u2", "B", 1300000000000, 6, "bad, as I said", "g1", None),
        ("u4", "D", 1609459200000, 4, "good", "g1", None),
        ("u5", "E", 1609459200000, 4, "good", "unknown", None),
    ], REVIEW_DDL)
    business, scorer = spark.createDataFrame([("g1",), ("g2",)], "business_id string"), RatingScorer()
    UP.init_review_state(spark, base, root, scorer, buckets=3)
    UP.refresh_stats(spark, root, business)
    assert read_table(spark, f"{root}/stats_yearly").count() == 3
    for _ in range(2):
        UP.refresh_stats(spark, root, business, UP.merge_reviews(spark, root, new, scorer))
        accepted = UP.read_silver(spark, root).where(row_accepted()).join(business, "business_id", "left_semi")
        for name, rebuilt in (("monthly", monthly_stats(accepted)), ("yearly", yearly_stats(accepted)), ("total", total_stats(accepted))):
            kept = UP.read_monthly_stats(spark, root) if name == "monthly" else read_table(spark, f"{root}/stats_{name}")
            assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, rebuilt.collect())) and kept.count() == 2


def test_stream_equals_batch_and_replay_changes_nothing(spark):
    base_dir = tempfile.mkdtemp(prefix="stream-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    landing = os.path.join(base_dir, "landing")

    def land(batch_no, rows):
        _lines(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"b{batch_no}"))

    def rv(uid, t, rating, gid="g1"):
        return json.dumps({"user_id": uid, "time": t, "rating": rating, "gmap_id": gid, "text": "fine"})

    first = [(1, "review", "r/1", 1, T0, rv("u1", 1609459200000, 5)), (2, "review", "r/1", 2, T0, "{bad")]
    second = [(3, "review", "r/2", 1, T0, rv("u1", 1609459200000, 5)),
              (4, "review", "r/2", 2, T0, rv("u2", 1100000000000, 2, "g2"))]
    root, ckpt = os.path.join(base_dir, "tables"), os.path.join(base_dir, "ckpt")
    land(1, first)
    ingest_reviews(spark, landing, root, ckpt, RatingScorer())
    land(2, second)
    ingest_reviews(spark, landing, root, ckpt, RatingScorer())  # restart resumes after batch 1
    result = UP.read_silver(spark, root)
    lines = _lines(spark, first + second)
    batch = R.review_rows(FD.valid_reviews(FD.parse_feed_lines(lines)).select(
        "user_id", "name", "time", "rating", "text", "gmap_id", "resp"))
    assert result.select("review_id", "rating").exceptAll(batch.select("review_id", "rating")).count() == 0
    assert result.count() == batch.count() == 2
    quarantined = spark.read.parquet(os.path.join(root, "quarantine"))
    assert quarantined.where(F.col("line_id") == 2).count() == 1


def test_mapping_is_computed_by_many_tasks(spark):
    from pyspark import TaskContext
    from placelens.sources.mapping import read_mapping, write_mapping_document

    def classified(batches):
        for batch in batches:
            yield batch.assign(assigned_group=str(TaskContext.get().taskAttemptId()), confidence_score=1.0)
    root = tempfile.mkdtemp(prefix="mapping-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    names = spark.range(0, 40, 1, 4).selectExpr("cast(id as string) original_category")
    write_mapping_document(names.mapInPandas(classified, "original_category string, assigned_group string, confidence_score double"), os.path.join(root, "doc"))
    assert read_mapping(spark, os.path.join(root, "doc")).select("assigned_group").distinct().count() == 4


def test_mapping_document_round_trip(spark):
    from placelens.sources.mapping import read_mapping, write_mapping_document
    root = tempfile.mkdtemp(prefix="mapping-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    # Made-up mapping rows, including quotes and accents.
    rows = [("Bakery", "Food and Dining", 0.5), ('Odd "quoted", name', "Retail and Shopping", 0.25),
            ("Ünïcode café", "Food and Dining", 0.1)]
    mapping = spark.createDataFrame(rows, "original_category string, assigned_group string, confidence_score double")
    write_mapping_document(mapping, os.path.join(root, "doc"))
    files = [f for f in os.listdir(os.path.join(root, "doc")) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(root, "doc", files[0]), encoding="utf-8") as f:
        doc = json.load(f)
    assert doc["statistics"]["categories"] == 3 and len(doc["details"]) == 4
    back = sorted(tuple(r) for r in read_mapping(spark, os.path.join(root, "doc")).collect())
    assert back == sorted(rows)
    # A pretty-printed document with the older keys is read whole.
    old = os.path.join(root, "old")
    os.makedirs(old)
    with open(os.path.join(old, "m.json"), "w", encoding="utf-8") as f:
        json.dump({"details": [{"category": "A", "group": "G"}, {"category": " ", "group": "G"}]}, f, indent=2)
    assert [tuple(r) for r in read_mapping(spark, old).collect()] == [("A", "G", None)]


def test_partitions_of_a_year_share_a_condition(spark):
    months = [(year, month, 0) for year in (2019, 2020) for month in range(1, 13)] + [(2021, 5, 1), (None, None, 0)]
    parts = spark.createDataFrame(months, "year int, month int, bucket int")
    others = spark.createDataFrame([(2021, 5, 0), (2021, 4, 1), (None, None, 1), (2018, 1, 0)], parts.schema)
    condition = UP.in_parts(parts)
    assert {tuple(r) for r in parts.unionByName(others).where(condition).collect()} == set(months)
    assert str(condition).count("year") == 4
    assert parts.where(UP.in_parts(parts.limit(0))).count() == 0


def test_landed_lines_are_parsed_once(spark):
    lines = spark.createDataFrame([(1, "review", "f", 1, None, '{"user_id": 7}'), (2, "review", "f", 2, None, " ")],
                                  "line_id long, feed string, file_name string, line_no long, landed_at timestamp, line string")
    staging = UP.Staging(spark)
    try:
        parsed = staging.parse(lines)
        assert parsed.columns == FD.parse_feed_lines(lines).columns and parsed.count() == 2
        plan = parsed._jdf.queryExecution().optimizedPlan().toString()
        assert "parquet" in plan and "json" not in plan
    finally:
        staging.clear()
