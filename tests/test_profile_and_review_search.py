"""Field profiles of landed lines and the review search on small hand-built tables."""

import datetime
import math
import re
from collections import Counter

from placelens.operators.profiling import feed_profile
from placelens.operators.textsearch import search_reviews, word_counts, write_index
from placelens.schemas import PLACE_FEED_SCHEMA, REVIEW_FEED_SCHEMA

LINES = "line_id long, feed string, file_name string, line_no long, landed_at timestamp, line string"
FIRST, SECOND = datetime.datetime(2021, 10, 1), datetime.datetime(2021, 10, 2)


def _profile(spark, lines):
    rows = [(i, feed, name, i, landed, line) for i, (feed, name, landed, line) in enumerate(lines)]
    return {(r.feed, r.field): tuple(r)[2:] for r in feed_profile(spark.createDataFrame(rows, LINES)).collect()}


def test_field_profile(spark):
    found = _profile(spark, [
        ("place", "p1", FIRST, '{"name":"only in the first landing"}'),
        ("place", "p1", SECOND, r'{"name":"Café","latitude":47,"MISC":{"a":["x"],"b":["y"]},"hours":[["Monday","9AM"]]}'),
        ("place", "p1", SECOND, '{"name": "Café", "latitude": 47.0, "MISC": {"b": ["y"], "c": null, "a": ["x"]}, "hours": []}'),
        ("place", "p1", SECOND, '{"name":" \\t","latitude":null,"MISC":{"c":null},"hours":[["9AM","Monday"]]}'),
        ("place", "p1", SECOND, '{"name":"cut off'),
        ("review", "r1", FIRST, '{"resp":{"other":1},"rating":5}'),
        ("review", "r1", FIRST, '{"resp":{"text":"Thanks","other":1},"rating":5}'),
        ("review", "r1", FIRST, '{"resp":{"time":null,"text":"Thanks"}}')])
    assert len(found) == len(PLACE_FEED_SCHEMA.fields) + len(REVIEW_FEED_SCHEMA.fields)
    assert found["place", "name"] == (3, 0, 1, 1)
    assert found["place", "latitude"] == (3, 1, 0, 1)
    assert found["place", "MISC"] == (3, 0, 1, 1)
    assert found["place", "hours"] == (3, 0, 1, 2)
    assert found["place", "url"] == (3, 3, 0, 0)
    assert found["review", "resp"] == (3, 0, 1, 1)
    assert found["review", "rating"] == (3, 1, 0, 1)


def test_field_profile_without_lines(spark):
    assert set(_profile(spark, []).values()) == {(0, 0, 0, 0)}


def _ranked(reviews, query, k):
    """BM25 over plain dictionaries."""
    split = lambda text: [w.lower() for w in re.findall(r"[^\W_]+", text or "")]
    documents = {}
    for business, text in reviews:
        documents.setdefault(business, Counter()).update(split(text))
    documents = {b: words for b, words in documents.items() if words}
    mean = sum(sum(d.values()) for d in documents.values()) / len(documents)
    scores = Counter()
    for word in set(split(query)):
        holders = [b for b, d in documents.items() if d[word]]
        for b in holders:
            f, length = documents[b][word], sum(documents[b].values())
            scores[b] += math.log(1 + (len(documents) - len(holders) + 0.5) / (len(holders) + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean))
    return sorted(((-round(s, 9), b) for b, s in scores.items()))[:k]


def test_review_search_equals_plain_bm25(spark, tmp_path):
    reviews = [("a", "Friendly staff, friendly prices"), ("a", None), ("b", "Staff was rude"), ("c", "Été: great café!"), ("d", "Staff was rude"),
               ("e", "..."), ("f", ""), ("g", "staff " * 50), ("h", "great coffee, friendly owner, long queue")]
    index = str(tmp_path / "index")
    write_index(word_counts(spark.createDataFrame(reviews, "business_id string, text string")), index)
    queries = ["friendly staff", "STAFF... friendly; staff!", "été", "?!", "", "unheard", "friendly staff", None]
    rows = search_reviews(spark, index, queries, 3).orderBy("query", "rank").collect()
    assert {r["query"] for r in rows} == {"friendly staff", "STAFF... friendly; staff!", "été"}
    for query in {r["query"] for r in rows}:
        found = [r for r in rows if r["query"] == query]
        assert [r["rank"] for r in found] == list(range(1, len(found) + 1))
        assert [(-round(r["score"], 9), r["business_id"]) for r in found] == _ranked(reviews, query, 3)
    assert search_reviews(spark, index, ["?"]).count() == 0
