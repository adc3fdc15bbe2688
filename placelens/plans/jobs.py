"""Runnable jobs over a folder of raw tables.

Each function takes a session and the folder holding the raw tables
(``places``, ``reviews``, ``feed_lines``, ``category_map``, ``zip_codes``,
``lexicon``, ``group_seeds``, ``sentiment_cases`` as Parquet) and returns a
DataFrame.  Jobs that write tables put them under the session's checkpoint
folder (see ``placelens.config``).  Views of one business run for the
business with the most reviews; lookups by a list of ids run for every key
seen in the feeds, unknown ones included.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.config import source_key, work_dir
from placelens.operators import history as H
from placelens.operators import nearby as N
from placelens.operators import opening as O
from placelens.operators import places as P
from placelens.operators import profiling as PR
from placelens.operators import quality as Q
from placelens.operators import recommend as RC
from placelens.operators import reviews as R
from placelens.operators import rollups as U
from placelens.operators import search as S
from placelens.operators import taxonomy as TX
from placelens.operators import textmodel as TM
from placelens.operators import textsearch as TS
from placelens.operators import words as W
from placelens.operators import sentiment as SE
from placelens.operators.sentiment import (LexiconScorer, RatingScorer, evaluate_labels,
                                           lexicon_scores, score_reviews)
from placelens.plans import erase as E
from placelens.plans import gold as G
from placelens.plans import increment as I
from placelens.plans import upsert as UP
from placelens.plans.layers import Layers, most_reviewed_business
from placelens.schemas import FOREIGN_KEYS
from placelens.sources import feeds as FD
from placelens.sources import landing as LD
from placelens.sources.mapping import read_mapping, write_mapping_document
from placelens.sources.tables import read_table, write_report, write_table

# Parameters of the sample calls of parameterised views.
SAMPLE_FIELD = "food_dining"
SAMPLE_MIN_RATING = 3
SAMPLE_CATEGORY_TEXT = "shop"
SAMPLE_NAME_QUERY = "shop"
SAMPLE_TAGS = ["Takeout"]
SAMPLE_LANDING_BYTES = 256 * 1024
SAMPLE_REVIEW_QUERIES = ["friendly staff", "great coffee", "long wait"]
# Recommendations are judged by the first visits after this day.
REPORT_DATE = "2020-12-31"


def _out(spark: SparkSession, data_dir: str, job: str) -> str:
    return work_dir(spark, source_key(data_dir), job)


def _all_ids(layers: Layers) -> DataFrame:
    """Every place key seen in either feed."""
    p = layers.places.select("gmap_id")
    r = layers.reviews.select("gmap_id")
    return p.unionByName(r).where(F.col("gmap_id").isNotNull()).distinct() \
        .select(F.col("gmap_id").alias("business_id"))


# --- silver and gold builds ---------------------------------------------------

def silver_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver business and category tables; return business."""
    layers = Layers(spark, data_dir)
    out = _out(spark, data_dir, "silver_places")
    write_table(layers.business, os.path.join(out, "business"), sort_within=["business_id"])
    write_table(layers.category, os.path.join(out, "category"))
    return read_table(spark, os.path.join(out, "business"))


def silver_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver review and customer tables; return review."""
    layers = Layers(spark, data_dir)
    out = _out(spark, data_dir, "silver_reviews")
    G.write_silver_review(layers.review, os.path.join(out, "review"))
    write_table(layers.customer, os.path.join(out, "customer"))
    return G.read_silver_review(spark, os.path.join(out, "review"))


def _publish(spark: SparkSession, data_dir: str, job: str) -> dict:
    layers = Layers(spark, data_dir)
    out = _out(spark, data_dir, job)
    silver = G.write_silver(layers.places, layers.reviews, layers.raw("zip_codes"),
                            layers.raw("category_map"), layers.scorer, out)
    return G.publish_gold(spark, silver, out)


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write all gold tables; return the gold review table."""
    paths = _publish(spark, data_dir, "publish_gold")
    return read_table(spark, paths["review"]).select(
        "review_id", "business_id", "customer_id", "time", "rating", "text", "sentiment_score",
        "sentiment_label", "has_response", "response_latency_hrs", "date", "month", "year")


def etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch run; row counts of the seven gold tables."""
    layers = Layers(spark, data_dir)
    return G.run_etl(spark, layers.places, layers.reviews, layers.raw("zip_codes"),
                     layers.raw("category_map"), layers.scorer, _out(spark, data_dir, "etl_run"))


def remove_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold, then remove every place key seen in the feeds: keys
    with reviews are blocked, keys without a place absent, the rest removed."""
    paths = _publish(spark, data_dir, "remove_businesses")
    return G.remove_businesses(spark, paths, _all_ids(Layers(spark, data_dir)))


def gold_export_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the gold tables to a relational database (an in-process
    Derby database of this session) and read back their row counts."""
    import uuid

    from placelens.sources.jdbc import export_jdbc
    paths = _publish(spark, data_dir, "gold_export_jdbc")
    url = f"jdbc:derby:memory:placelens_{uuid.uuid4().hex};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    counts = []
    from placelens.schemas import GOLD_TABLES
    for name in GOLD_TABLES:  # parents first
        export_jdbc(read_table(spark, paths[name]), url, f"gold_{name}", props)
        n = spark.read.jdbc(url, f"gold_{name}", properties=props).count()
        counts.append((name, n))
    return spark.createDataFrame(counts, "table_name string, row_count long")


# --- feeds and landing --------------------------------------------------------

def _quarantine(parsed: DataFrame, out: str) -> None:
    write_table(FD.quarantine(parsed), os.path.join(out, "quarantine"))


def feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity of every landed line; malformed ones also go to a quarantine table."""
    lines = Layers(spark, data_dir).raw("feed_lines")
    _quarantine(FD.parse_feed_lines(lines), _out(spark, data_dir, "feed_parse"))
    return FD.feed_validity(lines)


def line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed landed line with its reason and the fields at fault."""
    out = _out(spark, data_dir, "line_quarantine")
    _quarantine(FD.parse_feed_lines(Layers(spark, data_dir).raw("feed_lines")), out)
    return read_table(spark, os.path.join(out, "quarantine"))


def feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut the landed review lines into files of at most 256 KiB."""
    lines = Layers(spark, data_dir).raw("feed_lines").where(F.col("feed") == "review")
    return LD.land_feed(lines, _out(spark, data_dir, "feed_landing"), SAMPLE_LANDING_BYTES)


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return LD.landing_manifest(Layers(spark, data_dir).raw("feed_lines"))


def landing_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.landing_reconcile(Layers(spark, data_dir).raw("feed_lines"))


def review_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver reviews of the review feed, then the landed review lines
    merged in; returns the merged silver review table."""
    layers = Layers(spark, data_dir)
    root = _out(spark, data_dir, "review_upsert")
    UP.init_review_state(spark, layers.reviews, root, layers.scorer)
    UP.refresh_stats(spark, root, layers.business_ids)
    staging = UP.Staging(spark)
    try:
        parsed = staging.parse(layers.raw("feed_lines").where(F.col("feed") == "review"))
        _quarantine(parsed, root)
        parts = UP.merge_reviews(spark, root, FD.valid_reviews(parsed), layers.scorer)
    finally:
        staging.clear()
    UP.refresh_stats(spark, root, layers.business_ids, parts)
    return UP.read_silver(spark, root)


def place_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business table after the landed place lines; it is written with the
    category flags and the malformed lines."""
    layers = Layers(spark, data_dir)
    out = _out(spark, data_dir, "place_upsert")
    staging = UP.Staging(spark)
    try:
        parsed = staging.parse(layers.raw("feed_lines").where(F.col("feed") == "place"))
        _quarantine(parsed, out)
        business, category = UP.upsert_places(layers.places, FD.valid_places(parsed), layers.raw("zip_codes"),
                                              layers.raw("category_map"))
        write_table(business, os.path.join(out, "business"), sort_within=["business_id"])
        write_table(category, os.path.join(out, "category"))
    finally:
        staging.clear()
    return read_table(spark, os.path.join(out, "business"))


def place_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the versions of every place over all landings."""
    layers = Layers(spark, data_dir)
    path = os.path.join(_out(spark, data_dir, "place_history"), "place_history")
    parsed = FD.parse_feed_lines(layers.raw("feed_lines").where(F.col("feed") == "place"))
    states = H.place_states(layers.places, FD.valid_places(parsed), layers.raw("zip_codes"), layers.raw("category_map"))
    write_table(H.place_history(states), path, sort_within=["business_id", "version"])
    return read_table(spark, path)


def gold_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """All gold tables of the two feeds, brought up to date with the landed
    lines; returns the refreshed rollups of all grains."""
    layers = Layers(spark, data_dir)
    root = _out(spark, data_dir, "gold_increment")
    lookups = layers.raw("zip_codes"), layers.raw("category_map"), layers.scorer
    I.create_gold(spark, root, layers.places, layers.reviews, *lookups)
    I.apply_lines(spark, root, layers.raw("feed_lines"), *lookups)
    return I.read_rollups(spark, root)


def erase_customers(spark: SparkSession, data_dir: str, customer_ids: list[str] | None = None) -> DataFrame:
    """Build the gold tables and erase the given reviewers; by default the five
    with the most reviews."""
    layers = Layers(spark, data_dir)
    root = _out(spark, data_dir, "erase_customers")
    if customer_ids is None:
        busiest = layers.reviews.where("user_id <> ''").groupBy("user_id").count().orderBy(F.desc("count"), "user_id").limit(5)
        customer_ids = [row.user_id for row in busiest.collect()]
    lookups = layers.raw("zip_codes"), layers.raw("category_map")
    I.create_gold(spark, root, layers.places, layers.reviews, *lookups, layers.scorer)
    return E.erase_customers(spark, root, customer_ids, layers.reviews, layers.raw("feed_lines"), os.path.join(root, "raw"), *lookups)


def late_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.late_reviews(Layers(spark, data_dir).raw("feed_lines"))


def nested_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.nested_keys(Layers(spark, data_dir).raw("feed_lines"))


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every field of the landed feeds, saved as a JSON report."""
    path = os.path.join(_out(spark, data_dir, "feed_profile"), "report")
    profile = PR.feed_profile(Layers(spark, data_dir).raw("feed_lines"))
    write_report(profile, path)
    return spark.read.schema(profile.schema).json(path)


def irregular_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.irregular_hours(Layers(spark, data_dir).raw("feed_lines"))


# --- silver tables and rollups ------------------------------------------------

def customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).customer


def category_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).category


def monthly_rating_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sentiment per business scored from star ratings alone."""
    rows = R.review_rows(Layers(spark, data_dir).reviews)
    scored = score_reviews(rows.withColumn("text", F.lit("")), RatingScorer())
    return U.monthly_stats(scored)


def stats_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).stats_monthly


def stats_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).stats_yearly


def stats_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).stats_total


def stats_all_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return U.stats_by_grain(layers.monthly_partials)


def sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return SE.sentiment_summary(layers.review, layers.scorer.name)


def gold_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).rejects


def rollup_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disagreements between the three rollups as they were written."""
    paths = _publish(spark, data_dir, "rollup_consistency")
    return U.rollup_violations(*(read_table(spark, paths[f"stats_{grain}"]) for grain in ("monthly", "yearly", "total")))


def county_sentiment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return U.county_stats(layers.rated, layers.business)


def group_sentiment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return U.group_stats(layers.rated, layers.category)


def category_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How star ratings and sentiment of each category group develop by year."""
    layers = Layers(spark, data_dir)
    return U.group_trend(layers.rated, layers.category)


def price_level_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How pricier places are reviewed, by county."""
    layers = Layers(spark, data_dir)
    return U.price_stats(layers.rated, P.price_levels(layers.places, layers.raw("zip_codes")))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return layers.known(U.distinct_reviewers(layers.rated_rows))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return U.latency_percentiles(layers.rated_rows, layers.business)


def review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that most set good and bad reviews apart, per category group."""
    layers = Layers(spark, data_dir)
    return W.review_words(layers.gold_rows, layers.category)


# --- quality ------------------------------------------------------------------

def conform_gold_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).gold_business


def row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return Q.row_violations(layers.business, layers.review)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return Q.feed_key_violations(layers.places, layers.reviews)


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return Q.orphans(layers.reviews, layers.places, "gmap_id", count_name="review_rows")


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphans of every foreign key: the silver tables before gold rejects any
    row, and the published rollups."""
    gold = _publish(spark, data_dir, "foreign_key_check")
    silver = os.path.join(_out(spark, data_dir, "foreign_key_check"), "silver")
    tables = {name: read_table(spark, os.path.join(silver, name)) for name in ("business", "category", "customer", "review")}
    tables |= {name: read_table(spark, gold[name]) for name in ("stats_monthly", "stats_yearly", "stats_total")}
    checks = [Q.reference_check(tables[child], column, tables[parent], column).select(
        F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), F.lit(parent).alias("parent_table"),
        "child_rows", "orphan_rows", "orphan_keys") for child, column, parent in FOREIGN_KEYS]
    return reduce(DataFrame.unionByName, checks)


# --- profiling ----------------------------------------------------------------

def profile_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.profile_reviews(Layers(spark, data_dir).reviews)


def profile_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.profile_places(Layers(spark, data_dir).places)


def extract_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.cities_from_addresses(Layers(spark, data_dir).places)


def city_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.city_frequencies(PR.cities_from_addresses(Layers(spark, data_dir).places))


def attribute_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.attribute_catalog(Layers(spark, data_dir).places)


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.category_frequencies(Layers(spark, data_dir).places)


# --- taxonomy -----------------------------------------------------------------

def mapping_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.mapping_pairs(Layers(spark, data_dir).raw("category_map"))


def _built_mapping(layers: Layers, path: str) -> DataFrame:
    """Classify the feed's category vocabulary, write the mapping document and
    read it back."""
    mapping = TX.classify_categories(TX.category_vocabulary(layers.places), layers.raw("group_seeds"))
    write_mapping_document(mapping, path)
    return read_mapping(layers.spark, path)


def category_mapping_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category mapping document built from the place feed."""
    return _built_mapping(Layers(spark, data_dir), _out(spark, data_dir, "category_mapping"))


def regroup_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business and category tables grouped by a mapping built from the place
    feed itself, instead of a ready-made one; returns each place's groups."""
    layers = Layers(spark, data_dir)
    out = _out(spark, data_dir, "regroup_places")
    mapping = _built_mapping(layers, os.path.join(out, "category_mapping"))
    business, category = P.build_places(layers.places, layers.raw("zip_codes"), mapping)
    write_table(business, os.path.join(out, "business"), sort_within=["business_id"])
    write_table(category, os.path.join(out, "category"))
    return read_table(spark, os.path.join(out, "business")).select("business_id", "original_category", "new_category")


def business_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return TX.business_groups(layers.places, layers.raw("category_map"))


def multi_group_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.multi_group_distribution(business_groups(spark, data_dir))


def group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return TX.group_sizes(layers.raw("category_map"), layers.raw("group_seeds"))


def attribute_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.match_attributes(Layers(spark, data_dir).places, SAMPLE_TAGS)


# --- sentiment ----------------------------------------------------------------

def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return lexicon_scores(layers.scoring_rows, layers.raw("lexicon"))


def sentiment_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return evaluate_labels(layers.raw("sentiment_cases"), LexiconScorer(layers.raw("lexicon")))


def _trained(spark: SparkSession, data_dir: str):
    layers = Layers(spark, data_dir)
    model, train_rows, held = TM.train(layers.scoring_rows)
    model.write().overwrite().save(_out(spark, data_dir, "sentiment_model"))
    return layers, model, train_rows, held


def sentiment_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model, train_rows, held = _trained(spark, data_dir)
    return TM.evaluate(model, train_rows, held)


def _saved_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The classifier that ``sentiment_model_train`` saved; it is trained if
    none was saved yet.  One that cannot be read is an error."""
    path = _out(spark, data_dir, "sentiment_model")
    if not UP.table_exists(spark, path):
        _trained(spark, data_dir)
    return PipelineModel.load(path)


def model_sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the saved classifier."""
    return TM.model_scores(_saved_model(spark, data_dir), Layers(spark, data_dir).review_rows)


def rescore_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole review table with the saved classifier and rebuild the
    monthly, yearly and lifetime rollups from these scores."""
    layers = Layers(spark, data_dir, scorer=TM.ModelScorer(_saved_model(spark, data_dir)))
    out = _out(spark, data_dir, "rescore_reviews")
    G.write_silver_review(layers.review, os.path.join(out, "review"))
    review = G.read_silver_review(spark, os.path.join(out, "review"))
    accepted = U.with_calendar(review.where(Q.row_accepted()))
    write_table(layers.known(U.partials(accepted, ["business_id", "year", "month"], with_dates=True)), os.path.join(out, "partials"))
    stats = U.stats_from_monthly_partials(read_table(spark, os.path.join(out, "partials")))
    for name, table in zip(("stats_monthly", "stats_yearly", "stats_total"), stats):
        write_table(table, os.path.join(out, name))
    scored_from = F.when(F.coalesce("text", F.lit("")) != "", "text").otherwise("rating")
    return review.select("review_id", scored_from.alias("scored_from"), "sentiment_score", "sentiment_label")


def confidence_to_score(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = model_sentiment_score(spark, data_dir)
    return confidence_to_score_rows(scored)


def confidence_to_score_rows(scored: DataFrame) -> DataFrame:
    return SE.confidence_to_score(scored.select("review_id", "predicted_class", "confidence")).select(
        "review_id", "predicted_class", "confidence", "sentiment_score", "sentiment_label")


# --- serving views ------------------------------------------------------------

def search_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return S.search_businesses(layers.business, layers.category, field=SAMPLE_FIELD,
                               min_rating=SAMPLE_MIN_RATING)


def search_by_review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return S.search_businesses(layers.business, layers.category, sort_by="num_of_reviews")


def search_by_category_text(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return S.search_businesses(layers.business, layers.category, category_text=SAMPLE_CATEGORY_TEXT)


def name_word_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.match_name_words(Layers(spark, data_dir).business, SAMPLE_NAME_QUERY)


def businesses_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return S.in_group(layers.business, layers.category, SAMPLE_FIELD).select("business_id", "name")


def business_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return S.business_detail(layers.business, layers.category, _all_ids(layers))


def _sample_business(spark: SparkSession, data_dir: str) -> Layers:
    """Layers that hold the reviews of the most reviewed business only."""
    return Layers(spark, data_dir, business_id=most_reviewed_business(Layers(spark, data_dir).reviews))


def list_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _sample_business(spark, data_dir)
    return S.list_reviews(layers.gold_review, layers.business_id)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return S.rating_histogram(layers.rated_rows, _all_ids(layers), known=layers.business_ids)


def histogram_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    hist = S.rating_histogram(layers.rated_rows, layers.business.select("business_id"),
                              known=layers.business_ids)
    return S.scale_histogram(hist)


def lookup_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return S.lookup_totals(layers.stats_total, _all_ids(layers))


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _sample_business(spark, data_dir)
    return S.yearly_trend(layers.stats_yearly, layers.business_id)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _sample_business(spark, data_dir)
    return S.monthly_trend(layers.stats_monthly, layers.business_id)


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _sample_business(spark, data_dir)
    return S.trend_series(layers.stats_yearly, layers.stats_monthly, layers.business_id, "all")


def recent_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return layers.known(S.recent_reviews(layers.rated_rows, 2))


def review_search(spark: SparkSession, data_dir: str, queries: list[str] = SAMPLE_REVIEW_QUERIES, k: int = 20) -> DataFrame:
    """Index the words of all reviews and search the index."""
    layers = Layers(spark, data_dir)
    index = os.path.join(_out(spark, data_dir, "review_search"), "index")
    TS.write_index(layers.known(TS.word_counts(layers.rated_rows)), index)
    return TS.search_reviews(spark, index, queries, k)


def nearby_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest open businesses around every business."""
    return N.nearby_businesses(Layers(spark, data_dir).business)


def reviewer_recommendations(spark: SparkSession, data_dir: str, k: int = 10, as_of: str | None = None) -> DataFrame:
    """The ``k`` businesses each reviewer is most likely to visit next, learned
    from all gold reviews, or those up to the date ``as_of``.

    The model is saved.  A report beside it tells how a model of the reviews up
    to REPORT_DATE foresees later first visits, and how random choice does."""
    layers = Layers(spark, data_dir)
    out = _out(spark, data_dir, "reviewer_recommendations")
    visits = layers.gold_rows.select("customer_id", "business_id", "date").checkpoint()
    business = layers.business.select("business_id", "is_permanently_closed").checkpoint()

    earlier = RC.train(visits.where(F.col("date") <= REPORT_DATE))
    rates = RC.hit_rates(earlier, RC.recommend(earlier, business, k), business, visits.where(F.col("date") > REPORT_DATE), k)
    write_report(rates, os.path.join(out, "hit_rates"))

    recommender = RC.train(visits if as_of is None else visits.where(F.col("date") <= as_of))
    recommender.save(out)
    return RC.recommend(recommender, business, k)


def county_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.county_facet(Layers(spark, data_dir).business)


def city_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.city_facet(Layers(spark, data_dir).business)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.filter_options(Layers(spark, data_dir).business)


def weekly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.weekly_hours(Layers(spark, data_dir).business)


def open_businesses(spark: SparkSession, data_dir: str, weekday: str = "Friday", time: str = "18:30") -> DataFrame:
    """Businesses open at a moment of the week, and for how long."""
    return O.open_businesses(Layers(spark, data_dir).business, weekday, time)


def listing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.listing_columns(Layers(spark, data_dir).business)


def top_by_review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return S.top_by_review_count(layers.stats_yearly, layers.stats_total, 10)


def top_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    # Both boards rest on these sums; without a checkpoint all reviews would be scored twice.
    monthly, _, total = U.stats_from_monthly_partials(layers.monthly_partials.checkpoint())
    return S.top_by_sentiment(monthly, total, 10, 1)


def business_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return S.business_overview(layers.business, layers.stats_total, layers.stats_monthly,
                               layers.rated_rows, _all_ids(layers))


def response_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner reply rate and latency per business and year, over gold reviews."""
    layers = Layers(spark, data_dir)
    return layers.known(U.response_stats(layers.rated_rows))


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, businesses, active dates and mean rating per reviewer and
    year, over gold reviews."""
    return U.reviewer_activity(Layers(spark, data_dir).gold_rows)
