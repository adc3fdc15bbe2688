"""Lazy silver and gold layers over a folder of raw tables.

``Layers`` names the tables every query builds on.  Each property is a lazy
DataFrame; nothing runs until a query acts, and Catalyst prunes what a
query does not read (rollups never read review text, searches never read
reviews at all).
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.config import apply_session_defaults, checkpoint_partitioned, checkpoint_root, fit_shuffles
from placelens.operators import places as P
from placelens.operators import quality as Q
from placelens.operators import reviews as R
from placelens.operators import rollups as U
from placelens.operators.sentiment import LexiconScorer, score_reviews
from placelens.sources.tables import table


class Layers:
    """Raw, silver and gold tables of one input folder.

    ``scorer``: the text scorer for reviews; by default the lexicon scorer
    over the folder's ``lexicon`` table.  ``business_id``: keep only this
    business's reviews, before they are deduplicated and scored.
    """

    def __init__(self, spark: SparkSession, data_dir: str, scorer=None, business_id: str | None = None):
        apply_session_defaults(spark)
        checkpoint_root(spark)
        fit_shuffles(spark, os.path.join(data_dir, "reviews.parquet"))
        self.spark = spark
        self.data_dir = data_dir
        self._scorer = scorer
        self.business_id = business_id

    def raw(self, name: str) -> DataFrame:
        return table(self.spark, self.data_dir, name)

    @cached_property
    def scorer(self):
        return self._scorer or LexiconScorer(self.raw("lexicon"))

    # raw feeds
    @property
    def places(self) -> DataFrame:
        return self.raw("places")

    @property
    def reviews(self) -> DataFrame:
        reviews = self.raw("reviews")
        return reviews if self.business_id is None else reviews.where(F.col("gmap_id") == self.business_id)

    # silver
    @cached_property
    def business(self) -> DataFrame:
        return P.business_table(self.places, self.raw("zip_codes"), self.raw("category_map"))

    @cached_property
    def category(self) -> DataFrame:
        return P.category_table(self.places, self.raw("category_map"))

    @cached_property
    def review_rows(self) -> DataFrame:
        """Deduplicated review rows in table shape, not yet scored."""
        return R.review_rows(self.reviews)

    @cached_property
    def scoring_rows(self) -> DataFrame:
        """``review_rows`` checkpointed once, for plans that read them twice
        (text scoring reads the words and joins the scores back); without it
        Spark would deduplicate the feed twice."""
        return checkpoint_partitioned(self.review_rows)

    @cached_property
    def review(self) -> DataFrame:
        from placelens.schemas import SILVER_REVIEW_COLUMNS
        return score_reviews(self.scoring_rows, self.scorer).select(*SILVER_REVIEW_COLUMNS)

    @cached_property
    def customer(self) -> DataFrame:
        return R.customer_table(self.reviews)

    @cached_property
    def business_ids(self) -> DataFrame:
        """Keys of the business table: the distinct non-NULL place keys (no
        need to build the whole table to know them)."""
        return (self.places.where(F.col("gmap_id").isNotNull())
                .select(F.col("gmap_id").alias("business_id")).distinct())

    # gold
    @cached_property
    def routed(self) -> DataFrame:
        return Q.route_reviews(self.review, self.business_ids)

    @cached_property
    def accepted(self) -> DataFrame:
        """Accepted gold review rows with unrounded scores and calendar."""
        return U.with_calendar(Q.accepted_reviews(self.routed))

    @cached_property
    def gold_rows(self) -> DataFrame:
        """Accepted gold review rows without scores, for views that do not
        read them (histograms, newest reviews): no scoring runs at all."""
        routed = Q.route_reviews(self.review_rows, self.business_ids)
        return U.with_calendar(Q.accepted_reviews(routed))

    @cached_property
    def rejects(self) -> DataFrame:
        return Q.rejected_reviews(self.routed)

    @cached_property
    def gold_review(self) -> DataFrame:
        return Q.conform_review(Q.accepted_reviews(self.routed))

    @cached_property
    def gold_business(self) -> DataFrame:
        return Q.conform_business(self.business)

    # Per-business results are aggregated (or cut to top-n) *before* they
    # meet the place keys: rating checks are row-level, and whether a
    # business is known is the same for all its reviews.  A place holding a
    # large share of all reviews is then one partial row per task, never one
    # task holding all its reviews behind a join.

    @cached_property
    def rated(self) -> DataFrame:
        """Scored silver reviews that pass the gold rules for rows, with
        calendar columns; not yet checked against the place keys."""
        return U.with_calendar(self.review.where(Q.row_accepted()))

    @cached_property
    def rated_rows(self) -> DataFrame:
        """As ``rated`` but unscored, for views that do not read scores."""
        return U.with_calendar(self.review_rows.where(Q.row_accepted()))

    def known(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` whose business is in the place feed."""
        return df.join(self.business_ids, "business_id", "left_semi").select(*df.columns)

    @cached_property
    def monthly_partials(self) -> DataFrame:
        parts = U.partials(self.rated, ["business_id", "year", "month"], with_dates=True)
        return self.known(parts)

    @cached_property
    def stats_monthly(self) -> DataFrame:
        return U.stats_from_monthly_partials(self.monthly_partials)[0]

    @cached_property
    def stats_yearly(self) -> DataFrame:
        return U.stats_from_monthly_partials(self.monthly_partials)[1]

    @cached_property
    def stats_total(self) -> DataFrame:
        return U.stats_from_monthly_partials(self.monthly_partials)[2]


def most_reviewed_business(reviews: DataFrame) -> str | None:
    """The place key with the most review rows (ties by key); a one-value
    aggregate used to pick a sample business for single-business views."""
    row = (reviews.where(F.col("gmap_id").isNotNull()).groupBy("gmap_id").count()
           .orderBy(F.desc("count"), "gmap_id").select("gmap_id").first())
    return row[0] if row else None
