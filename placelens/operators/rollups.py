"""Sentiment rollups: monthly, yearly and lifetime measures per business,
and the same measures by county or category group.

Every rollup is built from *partials* — additive counts and an exact
decimal score sum — so coarser grains are sums of finer ones and means are
never averages of averages.  Aggregates combine partials map-side before
the shuffle, so a place holding a large share of all reviews does not load
one task.  County and group rollups aggregate reviews per (business, year)
first and join the small partials to the business attributes, which keeps
the skewed review rows out of any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.functions.numeric import mean_4, pct_2, score_sum
from placelens.schemas import GROUPS

REQUIRED = ["business_id", "time", "sentiment_score", "sentiment_label"]
_COUNTS = ["total_reviews", "positive_count", "neutral_count", "negative_count"]


def with_calendar(review: DataFrame) -> DataFrame:
    """Adds ``date``, ``month`` and ``year`` of the (UTC) review time."""
    return (review.withColumn("date", F.to_date("time"))
            .withColumn("month", F.month("time"))
            .withColumn("year", F.year("time")))


def _ensure_calendar(review: DataFrame) -> DataFrame:
    missing = [c for c in ("date", "month", "year") if c not in review.columns]
    return with_calendar(review) if missing else review


def partials(review: DataFrame, keys: list[str], with_dates: bool = False) -> DataFrame:
    """Additive measures per key: counts per label, exact score sum and the
    number of non-NULL scores (plus first and last date)."""
    lab = F.col("sentiment_label")
    aggs = [F.count(F.lit(1)).alias("total_reviews"),
            F.count_if(lab == "positive").alias("positive_count"),
            F.count_if(lab == "neutral").alias("neutral_count"),
            F.count_if(lab == "negative").alias("negative_count"),
            score_sum("sentiment_score").alias("score_sum"),
            F.count("sentiment_score").alias("score_n")]
    if with_dates:
        aggs += [F.min("date").alias("first_review_date"), F.max("date").alias("last_review_date")]
    return review.groupBy(*keys).agg(*aggs)


def merge_partials(parts: DataFrame, keys: list[str], with_dates: bool = False) -> DataFrame:
    """Sum partials up to coarser keys."""
    aggs = [F.sum(c).alias(c) for c in _COUNTS + ["score_sum", "score_n"]]
    if with_dates:
        aggs += [F.min("first_review_date").alias("first_review_date"),
                 F.max("last_review_date").alias("last_review_date")]
    return parts.groupBy(*keys).agg(*aggs)


def finish(parts: DataFrame, keys: list[str], with_dates: bool = False) -> DataFrame:
    """The eight measures from partials: shares to 2 places and the mean
    score to 4 places, both rounded half up."""
    cols = [F.col(k) for k in keys]
    cols += [F.col(c).cast("long").alias(c) for c in _COUNTS]
    cols += [pct_2(f"{lab}_count", "total_reviews").alias(f"{lab}_pct")
             for lab in ("positive", "neutral", "negative")]
    cols.append(mean_4("score_sum", "score_n").alias("avg_sentiment"))
    if with_dates:
        cols += [F.col("first_review_date"), F.col("last_review_date")]
    return parts.select(*cols)


def sentiment_stats(review: DataFrame, keys: list[str]) -> DataFrame:
    """The eight measures for any grouping keys."""
    return finish(partials(review, keys), keys)


def monthly_stats(review: DataFrame) -> DataFrame:
    keys = ["business_id", "year", "month"]
    return sentiment_stats(_ensure_calendar(review), keys)


def yearly_stats(review: DataFrame) -> DataFrame:
    keys = ["business_id", "year"]
    return sentiment_stats(_ensure_calendar(review), keys)


def total_stats(review: DataFrame) -> DataFrame:
    """Lifetime measures with first and last review dates (one aggregate)."""
    r = _ensure_calendar(review)
    return finish(partials(r, ["business_id"], with_dates=True), ["business_id"], with_dates=True)


def all_stats(review: DataFrame) -> DataFrame:
    """All three grains, labelled by ``grain``: 'month', 'year' (month NULL) and
    'total' (year and month NULL).  Raises ``ValueError`` when a required column
    is missing."""
    missing = [c for c in REQUIRED if c not in review.columns]
    if missing:
        raise ValueError(f"rollup input lacks columns: {', '.join(missing)}")
    return stats_by_grain(partials(_ensure_calendar(review), ["business_id", "year", "month"]))


def stats_by_grain(monthly_parts: DataFrame) -> DataFrame:
    """``all_stats`` from monthly partials, which are few beside the reviews."""
    grouped = monthly_parts.groupingSets(
        [["business_id", "year", "month"], ["business_id", "year"], ["business_id"]], "business_id", "year", "month")
    parts = grouped.agg(*[F.sum(c).alias(c) for c in _COUNTS + ["score_sum", "score_n"]], F.grouping_id().alias("_gid"))
    grain = F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "year").otherwise("total")
    return finish(parts.withColumn("grain", grain), ["grain", "business_id", "year", "month"])


def stats_from_monthly_partials(monthly_parts: DataFrame):
    """(monthly, yearly, total) measures from one monthly partials table,
    which is read once and rolled up; the totals include first and last
    review dates."""
    monthly = finish(monthly_parts, ["business_id", "year", "month"])
    yearly = finish(merge_partials(monthly_parts, ["business_id", "year"]), ["business_id", "year"])
    total = finish(merge_partials(monthly_parts, ["business_id"], with_dates=True),
                   ["business_id"], with_dates=True)
    return monthly, yearly, total


def county_stats(review: DataFrame, business: DataFrame) -> DataFrame:
    """Yearly measures by county (NULL county is one group) over reviews of
    businesses located there."""
    parts = partials(_ensure_calendar(review), ["business_id", "year"])
    located = parts.join(business.select("business_id", "county"), "business_id")
    return finish(merge_partials(located, ["county", "year"]), ["county", "year"])


def group_flags(category: DataFrame) -> DataFrame:
    """(business_id, group_flag): one row per flag that is true for a business."""
    return category.select("business_id", F.explode(F.array(*[
        F.when(F.col(flag), F.lit(flag)) for _, flag in GROUPS])).alias("group_flag")) \
        .where(F.col("group_flag").isNotNull())


def group_stats(review: DataFrame, category: DataFrame) -> DataFrame:
    """Yearly measures by category group flag; a review counts once under
    every flag that is true for its business."""
    parts = partials(_ensure_calendar(review), ["business_id", "year"])
    tagged = parts.join(group_flags(category), "business_id")
    return finish(merge_partials(tagged, ["group_flag", "year"]), ["group_flag", "year"])


def group_trend(review: DataFrame, category: DataFrame) -> DataFrame:
    """Yearly reviews, mean star rating (2 places, half up) and mean sentiment
    by category group flag.  Means are over reviews; NULLs are skipped."""
    sums = ["total_reviews", "score_sum", "score_n", "rating_sum", "rating_n"]
    parts = _ensure_calendar(review).groupBy("business_id", "year").agg(
        F.count(F.lit(1)).alias("total_reviews"), score_sum("sentiment_score").alias("score_sum"),
        F.count("sentiment_score").alias("score_n"), F.sum("rating").alias("rating_sum"), F.count("rating").alias("rating_n"))
    merged = parts.join(group_flags(category), "business_id").groupBy("group_flag", "year").agg(*[F.sum(c).alias(c) for c in sums])
    mean_rating = pct_2("rating_sum", F.col("rating_n") * 100)  # a share of 100 per rating is the mean
    return merged.select("group_flag", "year", "total_reviews", mean_rating.cast("decimal(3,2)").alias("avg_rating"),
                         mean_4("score_sum", "score_n").alias("avg_sentiment"))


def price_stats(review: DataFrame, levels: DataFrame) -> DataFrame:
    """Reviews and mean sentiment per price level and county (each may be NULL)
    for businesses with their ``price_level`` and ``county``."""
    keys = ["price_level", "county"]
    located = partials(review, ["business_id"]).join(levels, "business_id")
    return finish(merge_partials(located, keys), keys).select(*keys, "total_reviews", "avg_sentiment")


def distinct_reviewers(review: DataFrame) -> DataFrame:
    """Distinct reviewers per business and year.

    Each reviewer is first kept once, then counted.  This is exact, and smaller than
    sketches, which take kilobytes for every business and year, however quiet."""
    keys = ["business_id", "year"]
    return (_ensure_calendar(review).select(*keys, "customer_id").distinct()
            .groupBy(*keys).agg(F.count("customer_id").alias("distinct_reviewers")))


def latency_sketches(review: DataFrame, size: int = 2000) -> DataFrame:
    """A quantile sketch of the reply latencies of each business and year, with
    the number of ``replies``.  Sketches merge, so any coarser view adds them up
    instead of reading reviews again.  Groups of up to ``size`` replies are exact;
    beyond that, ranks are off by some 0.25% of the group."""
    replied = _ensure_calendar(review).where(F.col("response_latency_hrs").isNotNull())
    return replied.groupBy("business_id", "year").agg(
        F.count(F.lit(1)).alias("replies"),
        F.kll_sketch_agg_double(F.col("response_latency_hrs").cast("double"), size).alias("latencies"))


def latency_percentiles(review: DataFrame, business: DataFrame, size: int = 2000) -> DataFrame:
    """Approximate median and 90th percentile of reply latency per county
    and year, merged from ``latency_sketches``."""
    located = latency_sketches(review, size).join(business.select("business_id", "county"), "business_id")
    merged = located.groupBy("county", "year").agg(
        F.sum("replies").alias("replies"), F.kll_merge_agg_double("latencies", size).alias("latencies"))
    at = lambda rank: F.kll_sketch_get_quantile_double("latencies", F.lit(rank))
    return merged.select("county", "year", "replies", at(0.5).alias("p50_hrs"), at(0.9).alias("p90_hrs"))


def rollup_violations(monthly: DataFrame, yearly: DataFrame, total: DataFrame) -> DataFrame:
    """Broken rollup laws, one row each: monthly sums against the yearly
    row, yearly sums against the lifetime row, and label counts against
    ``total_reviews`` in every row."""
    measures = _COUNTS

    def long_form(df, keys, grain):
        stacked = df.select(*keys, F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).cast("long").alias("value")) for m in measures
        ])).alias("m"))
        return stacked.select(*keys, F.lit(grain).alias("grain"), "m.measure", "m.value")

    m_sum = long_form(monthly, ["business_id", "year"], "year").groupBy(
        "business_id", "year", "grain", "measure").agg(F.sum("value").alias("actual"))
    y_val = long_form(yearly, ["business_id", "year"], "year").withColumnRenamed("value", "expected")
    month_vs_year = (y_val.join(m_sum, ["business_id", "year", "grain", "measure"], "full")
                     .where(~F.col("expected").eqNullSafe(F.col("actual"))))

    y_sum = long_form(yearly, ["business_id"], "total").groupBy(
        "business_id", "grain", "measure").agg(F.sum("value").alias("actual"))
    t_val = long_form(total, ["business_id"], "total").withColumnRenamed("value", "expected")
    year_vs_total = (t_val.join(y_sum, ["business_id", "grain", "measure"], "full")
                     .where(~F.col("expected").eqNullSafe(F.col("actual")))
                     .withColumn("year", F.lit(None).cast("int")))

    def label_law(df, grain, year_col):
        labels = F.col("positive_count") + F.col("neutral_count") + F.col("negative_count")
        return df.where(labels != F.col("total_reviews")).select(
            "business_id", F.lit(grain).alias("grain"), year_col.alias("year"),
            F.lit("label_counts").alias("measure"),
            F.col("total_reviews").cast("long").alias("expected"), labels.cast("long").alias("actual"))

    cols = ["business_id", "grain", "year", "measure", "expected", "actual"]
    return (month_vs_year.select(*cols)
            .unionByName(year_vs_total.select(*cols))
            .unionByName(label_law(monthly, "month", F.col("year")))
            .unionByName(label_law(yearly, "year", F.col("year")))
            .unionByName(label_law(total, "total", F.lit(None).cast("int"))))


def response_stats(review: DataFrame) -> DataFrame:
    """Owner replies per business and year: reviews, replies, the reply share
    (2 places, half up), the mean reply latency in hours over replies with a
    time (2 places, half up, from exact milliseconds) and replies dated
    before their review."""
    r = _ensure_calendar(review)
    lat = F.col("response_latency_hrs")
    ms = F.round(lat * 3_600_000).cast("long")  # latencies come from whole milliseconds
    parts = r.groupBy("business_id", "year").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_if(F.col("has_response")).alias("replies"),
        F.sum(ms).alias("_ms"), F.count(ms).alias("_n"),
        F.count_if(lat < 0).alias("early_replies"))
    mean_ms = F.col("_ms").cast("decimal(30,0)")
    n = F.col("_n").cast("decimal(20,0)")
    # hours * 100 rounded half away from zero = (2 * |ms| * 100 + 3.6e6 * n) div (7.2e6 * n)
    q = F.floor((F.abs(mean_ms) * 200 + n * 3_600_000) / (n * 7_200_000)).cast("decimal(30,0)")
    mean_hours = F.when(F.col("_n") > 0, (F.when(mean_ms < 0, -q).otherwise(q) / 100).cast("decimal(12,2)"))
    return parts.select("business_id", "year", "total_reviews", "replies",
                        pct_2("replies", "total_reviews").alias("reply_pct"),
                        mean_hours.alias("mean_reply_hrs"), "early_replies")


def reviewer_activity(review: DataFrame) -> DataFrame:
    """Per reviewer and year: reviews, distinct businesses, first and last
    review date and mean star rating (2 places, half up, NULL ratings
    skipped).  Partial aggregation keeps a very active reviewer off a single
    task; distinct businesses are counted from (reviewer, year, business)
    pairs that were aggregated first."""
    r = _ensure_calendar(review)
    per_business = r.groupBy("customer_id", "year", "business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rs"), F.count("rating").alias("rn"),
        F.min("date").alias("d0"), F.max("date").alias("d1"))
    parts = per_business.groupBy("customer_id", "year").agg(
        F.sum("n").alias("reviews"), F.count(F.lit(1)).alias("businesses"),
        F.sum("rs").alias("rs"), F.sum("rn").alias("rn"),
        F.min("d0").alias("first_review_date"), F.max("d1").alias("last_review_date"))
    rs, rn = F.col("rs").cast("decimal(20,0)"), F.col("rn").cast("decimal(20,0)")
    q = F.floor((rs * 200 + rn) / (rn * 2)).cast("decimal(30,0)")
    mean = F.when(F.col("rn") > 0, (q / 100).cast("decimal(5,2)"))
    return parts.select("customer_id", "year", F.col("reviews").cast("long").alias("reviews"),
                        F.col("businesses").cast("long").alias("businesses"),
                        "first_review_date", "last_review_date", mean.alias("mean_rating"))
