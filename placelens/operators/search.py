"""Serving queries over the business, category, review and stats tables:
search, facets, detail lookups, review pages, histograms, trends,
leaderboards and listing fields.

Lookups by id take the ids as a DataFrame (or a list), so one call serves
many businesses.  Paged results use a per-partition top-k; per-business
top-n windows get a partial top-n before the shuffle, so a very popular
business never sends all its reviews to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelens.functions.ranking import paginate, with_position
from placelens.functions.text import WEEKDAYS, contains_ci, word_list
from placelens.schemas import GROUP_FLAGS

SEARCH_COLUMNS = ["rank", "business_id", "name", "address", "county", "city",
                  "avg_rating", "num_of_reviews", "original_category"]


def check_field(field: str) -> str:
    if field not in GROUP_FLAGS:
        raise ValueError(f"unknown group field: {field!r}")
    return field


def _given(v) -> bool:
    return v is not None and v != ""


def id_frame(spark: SparkSession, ids, name: str = "business_id") -> DataFrame:
    """Distinct ids from a DataFrame (first column) or a Python list."""
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).cast("string").alias(name)).distinct()
    return spark.createDataFrame([(str(i),) for i in ids], f"{name} string").distinct()


def in_group(business: DataFrame, category: DataFrame, field: str) -> DataFrame:
    """Businesses whose ``field`` flag is true (semi join)."""
    check_field(field)
    return business.join(category.where(F.col(field)).select("business_id"), "business_id", "left_semi")


def filter_businesses(business: DataFrame, county=None, city=None,
                      min_rating=None, max_rating=None) -> DataFrame:
    """AND of the given filters; location compares with the lower-cased
    argument, rating bounds are inclusive (NULL fails a bound), an empty
    string means no filter."""
    out = business
    if _given(county):
        out = out.where(F.col("county") == str(county).lower())
    if _given(city):
        out = out.where(F.col("city") == str(city).lower())
    if _given(min_rating):
        out = out.where(F.col("avg_rating") >= float(min_rating))
    if _given(max_rating):
        out = out.where(F.col("avg_rating") <= float(max_rating))
    return out


def match_name(business: DataFrame, text: str) -> DataFrame:
    """Case-insensitive substring match on the name where '%' matches any
    run and '_' one character; a backslash is an ordinary one."""
    return business.where(F.col("name").ilike("%" + text.replace("\\", "\\\\") + "%"))


def search_businesses(business: DataFrame, category: DataFrame, field=None, county=None,
                      city=None, min_rating=None, max_rating=None, name=None,
                      category_text=None, sort_by: str = "avg_rating",
                      page: int = 1, page_size: int = 20) -> DataFrame:
    """Filtered, ordered, paged business search.  ``sort_by`` is
    'avg_rating' or 'num_of_reviews' (descending, NULLs last, ties by id);
    ``category_text`` is a literal case-insensitive match on the original
    category text."""
    if sort_by not in ("avg_rating", "num_of_reviews"):
        raise ValueError(f"unknown sort: {sort_by!r}")
    out = business
    if _given(field):
        out = in_group(out, category, field)
    out = filter_businesses(out, county, city, min_rating, max_rating)
    if _given(name):
        out = match_name(out, name)
    if _given(category_text):
        out = out.where(contains_ci("original_category", category_text))
    shaped = out.select("business_id", "name", "address", "county", "city", "avg_rating",
                        F.coalesce(F.col("num_of_reviews"), F.lit(0)).alias("num_of_reviews"),
                        F.col("num_of_reviews").alias("_sort_reviews"), "original_category")
    sort_col = "_sort_reviews" if sort_by == "num_of_reviews" else "avg_rating"
    order = [F.desc_nulls_last(sort_col), F.asc("business_id")]
    return paginate(shaped, order, page, page_size).select(*SEARCH_COLUMNS)


def query_words(spark: SparkSession, query: str) -> list[str]:
    """The words of a query text, extracted by the same expression as the
    names are (the query is a parameter, not data)."""
    row = spark.range(1).select(F.array_distinct(word_list(F.lit(query))).alias("w")).first()
    return list(row["w"])


def match_name_words(business: DataFrame, query: str) -> DataFrame:
    """Businesses whose name holds every word of ``query`` as a whole word
    (runs of letters and digits, case-folded, no stemming).  A query without
    words matches nothing."""
    words = query_words(business.sparkSession, query)
    if not words:
        return business.where(F.lit(False)).select("business_id", "name")
    wanted = F.array(*[F.lit(w) for w in words])
    hit = F.size(F.array_except(wanted, word_list("name"))) == 0
    return business.where(hit).select("business_id", "name")


def business_detail(business: DataFrame, category: DataFrame, ids) -> DataFrame:
    """Full records of the listed ids with their ten flags (NULL without a
    category row); unknown ids give no row."""
    wanted = id_frame(business.sparkSession, ids)
    found = business.join(wanted, "business_id", "left_semi")
    return found.join(category, "business_id", "left")


def county_facet(business: DataFrame, search: str | None = None) -> DataFrame:
    """Sorted distinct non-NULL counties with positions; ``search`` is a
    literal case-insensitive substring."""
    c = business.where(F.col("county").isNotNull()).select("county").distinct()
    if _given(search):
        c = c.where(contains_ci("county", search))
    return with_position(c, [F.col("county")]).select(
        "county", F.col("position").cast("int").alias("position"))


def city_facet(business: DataFrame, county: str | None = None, search: str | None = None) -> DataFrame:
    """Sorted distinct non-NULL cities, optionally within one county."""
    b = business
    if _given(county):
        b = b.where(F.col("county") == str(county).lower())
    c = b.where(F.col("city").isNotNull()).select("city").distinct()
    if _given(search):
        c = c.where(contains_ci("city", search))
    return with_position(c, [F.col("city")]).select(
        "city", F.col("position").cast("int").alias("position"))


def filter_options(business: DataFrame, county: str | None = None) -> DataFrame:
    """Every filter choice as (facet, value): the ten group fields, the
    counties, the cities (narrowed by ``county``) and ratings 1 to 5."""
    spark = business.sparkSession
    fields = spark.createDataFrame([("field", f) for f in GROUP_FLAGS], "facet string, value string")
    ratings = spark.createDataFrame([("rating", str(r)) for r in range(1, 6)], "facet string, value string")
    counties = (business.where(F.col("county").isNotNull())
                .select(F.lit("county").alias("facet"), F.col("county").alias("value")).distinct())
    b = business if not _given(county) else business.where(F.col("county") == str(county).lower())
    cities = (b.where(F.col("city").isNotNull())
              .select(F.lit("city").alias("facet"), F.col("city").alias("value")).distinct())
    return fields.unionByName(counties).unionByName(cities).unionByName(ratings)


def listing_columns(business: DataFrame) -> DataFrame:
    """Display fields of a listing card: address with fallbacks, rounded
    stars, category text cut at 40 characters, description placeholder."""
    def present(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != "") & (F.col(c) != "null")

    address = (F.when(present("address"), F.col("address"))
               .when(present("city") & present("county"), F.concat_ws(", ", "city", "county"))
               .otherwise(F.lit("Address not available")))
    stars = F.coalesce(F.round(F.col("avg_rating")).cast("int"), F.lit(0))
    cat = F.when(present("original_category"), F.col("original_category")).otherwise(F.lit("Uncategorized"))
    cat_text = F.when(F.length(cat) > 40, F.concat(F.substring(cat, 1, 40), F.lit("..."))).otherwise(cat)
    desc = F.when(present("description"), F.col("description")).otherwise(F.lit("No description available"))
    return business.select("business_id", address.alias("display_address"), stars.alias("stars"),
                           cat_text.alias("category_text"), desc.alias("display_description"))


def weekly_hours(business: DataFrame) -> DataFrame:
    """Hours JSON to one row per known weekday, Monday first (day_index 1
    to 7); unknown names and unparsable hours give no rows."""
    parsed = business.select("business_id", F.from_json("hours", "map<string,string>").alias("h"))
    days = F.array(*[F.lit(d) for d in WEEKDAYS])
    return (parsed.select("business_id", F.explode("h").alias("day", "range"))
            .withColumn("day_index", F.array_position(days, F.col("day")).cast("int"))
            .where(F.col("day_index") > 0)
            .select("business_id", "day", "day_index", "range"))


# --- reviews and stats views -------------------------------------------------

def list_reviews(review: DataFrame, business_id: str, rating: int | None = None,
                 page: int = 1, page_size: int = 20) -> DataFrame:
    """One business's reviews, newest first (ties by id), paged, with the
    total before paging on every row."""
    rows = review.where(F.col("business_id") == business_id)
    if _given(rating):
        rows = rows.where(F.col("rating") == int(rating))
    total = rows.count()
    order = [F.desc("time"), F.asc("review_id")]
    page_rows = paginate(rows, order, page, page_size)
    return page_rows.select("rank", "review_id", "customer_id", "time", "rating", "text",
                            "sentiment_label", "has_response",
                            F.lit(total).cast("long").alias("total_count"))


def rating_histogram(review: DataFrame, ids, known: DataFrame | None = None) -> DataFrame:
    """Five rows per listed id, stars 5 down to 1, zero-filled, with the
    number of rated reviews (NULL ratings left out).  Counts are taken per
    business first; ``known`` (business ids) then limits them to businesses
    whose reviews count, and the listed ids are left-joined to the counts."""
    wanted = id_frame(review.sparkSession, ids)
    counts = (review.groupBy("business_id")
              .agg(*[F.count_if(F.col("rating") == s).alias(f"s{s}") for s in range(5, 0, -1)],
                   F.count("rating").alias("total_rated")))
    if known is not None:
        counts = counts.join(known, "business_id", "left_semi").select(*counts.columns)
    joined = wanted.join(counts, "business_id", "left")
    stacked = joined.select("business_id", F.coalesce("total_rated", F.lit(0)).alias("total_rated"),
                            F.explode(F.array(*[F.struct(F.lit(s).alias("stars"),
                                                         F.coalesce(F.col(f"s{s}"), F.lit(0)).alias("n"))
                                                for s in range(5, 0, -1)])).alias("b"))
    return stacked.select("business_id", F.col("b.stars").alias("stars"),
                          F.col("b.n").cast("long").alias("review_count"),
                          F.col("total_rated").cast("long").alias("total_rated"))


def scale_histogram(histogram: DataFrame) -> DataFrame:
    """bar_pct = count * 100 / the business's largest count (0 if that is 0)."""
    top = F.max("review_count").over(Window.partitionBy("business_id"))
    bar = F.when(top > 0, F.col("review_count") * 100.0 / top).otherwise(F.lit(0.0))
    return histogram.select("business_id", "stars", "review_count", bar.alias("bar_pct"))


def lookup_totals(stats_total: DataFrame, ids) -> DataFrame:
    """Lifetime stats per listed id; ids without stats get zero counts and
    NULL shares, mean and dates."""
    wanted = id_frame(stats_total.sparkSession, ids)
    joined = wanted.join(stats_total, "business_id", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "business_id",
        *[F.coalesce(F.col(c), zero).alias(c)
          for c in ("total_reviews", "positive_count", "neutral_count", "negative_count")],
        "positive_pct", "neutral_pct", "negative_pct", "avg_sentiment",
        "first_review_date", "last_review_date")


def yearly_trend(stats_yearly: DataFrame, business_id: str) -> DataFrame:
    return (stats_yearly.where(F.col("business_id") == business_id)
            .select("year", "total_reviews", "positive_count", "neutral_count",
                    "negative_count", "avg_sentiment").orderBy("year"))


def monthly_trend(stats_monthly: DataFrame, business_id: str, year: int | None = None) -> DataFrame:
    rows = stats_monthly.where(F.col("business_id") == business_id)
    if _given(year):
        rows = rows.where(F.col("year") == int(year))
    return rows.select("year", "month", "total_reviews", "positive_count", "neutral_count",
                       "negative_count", "avg_sentiment").orderBy("year", "month")


def trend_series(stats_yearly: DataFrame, stats_monthly: DataFrame, business_id: str,
                 period: str = "all") -> DataFrame:
    """Chart rows: yearly for 'all', else that year's months labelled
    'm/yyyy'; NULL means become 0; the business's years on every row."""
    # One business's years: a short parameter list for the chart axis.
    year_rows = (stats_yearly.where(F.col("business_id") == business_id)
                 .select("year").distinct().collect())
    years = sorted(r["year"] for r in year_rows if r["year"] is not None)
    measures = ["total_reviews", "positive_count", "neutral_count", "negative_count"]
    avg0 = F.coalesce(F.col("avg_sentiment"), F.lit(0).cast("decimal(5,4)")).alias("avg_sentiment")
    if str(period) == "all":
        rows = stats_yearly.where(F.col("business_id") == business_id).select(
            F.col("year").cast("string").alias("label"), F.col("year").alias("_y"), F.lit(0).alias("_m"),
            *measures, avg0)
    else:
        y = int(period)
        rows = stats_monthly.where((F.col("business_id") == business_id) & (F.col("year") == y)).select(
            F.concat_ws("/", F.col("month").cast("string"), F.col("year").cast("string")).alias("label"),
            F.col("year").alias("_y"), F.col("month").alias("_m"), *measures, avg0)
    # At most one business's years or months: a tiny window.
    pos = F.row_number().over(Window.orderBy("_y", "_m")).cast("int")
    available = F.array(*[F.lit(y).cast("int") for y in years]).cast("array<int>")
    return rows.withColumn("position", pos).select(
        "label", "position", *measures, "avg_sentiment", available.alias("available_years"))


def recent_reviews(review: DataFrame, n: int = 2) -> DataFrame:
    """The newest ``n`` reviews of every business (ties by id)."""
    w = Window.partitionBy("business_id").orderBy(F.desc("time"), F.asc("review_id"))
    return (review.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("business_id", F.col("rank").cast("int").alias("rank"), "review_id", "time",
                    "rating", "text"))


def top_by_review_count(stats_yearly: DataFrame, stats_total: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` businesses by review count per year and over all time."""
    w = Window.partitionBy("year").orderBy(F.desc("total_reviews"), F.asc("business_id"))
    yearly = (stats_yearly.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
              .select(F.lit("year").alias("board"), "year", F.col("rank").cast("int").alias("rank"),
                      "business_id", "total_reviews"))
    overall = paginate(stats_total, [F.desc("total_reviews"), F.asc("business_id")], 1, k)
    overall = overall.select(F.lit("all").alias("board"), F.lit(None).cast("int").alias("year"),
                             F.col("rank").cast("int").alias("rank"), "business_id", "total_reviews")
    return yearly.unionByName(overall)


def top_by_sentiment(stats_monthly: DataFrame, stats_total: DataFrame, k: int = 10,
                     min_reviews: int = 1) -> DataFrame:
    """Top ``k`` businesses by mean sentiment per month and over all time,
    among those with at least ``min_reviews`` reviews; ties by review count
    then id; NULL means excluded."""
    order = [F.desc("avg_sentiment"), F.desc("total_reviews"), F.asc("business_id")]
    m = stats_monthly.where(F.col("avg_sentiment").isNotNull() & (F.col("total_reviews") >= min_reviews))
    w = Window.partitionBy("year", "month").orderBy(*order)
    monthly = (m.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
               .select(F.lit("month").alias("board"), "year", "month",
                       F.col("rank").cast("int").alias("rank"), "business_id", "avg_sentiment",
                       "total_reviews"))
    t = stats_total.where(F.col("avg_sentiment").isNotNull() & (F.col("total_reviews") >= min_reviews))
    overall = paginate(t, order, 1, k).select(
        F.lit("all").alias("board"), F.lit(None).cast("int").alias("year"),
        F.lit(None).cast("int").alias("month"), F.col("rank").cast("int").alias("rank"),
        "business_id", "avg_sentiment", "total_reviews")
    return monthly.unionByName(overall)


def business_overview(business: DataFrame, stats_total: DataFrame, stats_monthly: DataFrame,
                      review: DataFrame, ids) -> DataFrame:
    """One nested row per listed business: record, lifetime total, monthly
    trend (sorted) and its two newest reviews."""
    wanted = id_frame(business.sparkSession, ids)
    base = business.join(wanted, "business_id", "left_semi").select("business_id", "name", "avg_rating")
    monthly = (stats_monthly.join(wanted, "business_id", "left_semi").groupBy("business_id")
               .agg(F.array_sort(F.collect_list(F.struct(
                   "year", "month", "total_reviews", "avg_sentiment"))).alias("monthly")))
    recent = (recent_reviews(review, 2).join(wanted, "business_id", "left_semi")
              .join(base.select("business_id"), "business_id", "left_semi")
              .groupBy("business_id")
              .agg(F.array_sort(F.collect_list(F.struct("rank", "review_id", "time", "rating", "text")))
                   .alias("_r")))
    recent = recent.select("business_id", F.transform("_r", lambda x: F.struct(
        x["review_id"].alias("review_id"), x["time"].alias("time"), x["rating"].alias("rating"),
        x["text"].alias("text"))).alias("recent"))
    totals = stats_total.select("business_id", "total_reviews")
    empty_m = F.array().cast("array<struct<year:int,month:int,total_reviews:bigint,avg_sentiment:decimal(5,4)>>")
    empty_r = F.array().cast("array<struct<review_id:string,time:timestamp,rating:int,text:string>>")
    return (base.join(totals, "business_id", "left").join(monthly, "business_id", "left")
            .join(recent, "business_id", "left")
            .select("business_id", "name", "avg_rating",
                    F.coalesce("total_reviews", F.lit(0).cast("long")).alias("total_reviews"),
                    F.coalesce("monthly", empty_m).alias("monthly"),
                    F.coalesce("recent", empty_r).alias("recent")))
