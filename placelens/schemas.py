"""Fixed schemas of the raw feeds and the output tables.

Feeds are read against these schemas instead of inferring them, so a
malformed value is detected per line and never widens a column type.
Coordinates and ratings are doubles (a 32-bit float turns 47.6062095 into
47.6062088 and lifts a 0.6 score above the 0.6 threshold).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one place line.  The feed spells the attribute map "MISC"; the
# typed tables call it "misc".
PLACE_FEED_SCHEMA = T.StructType([
    T.StructField("gmap_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("category", T.ArrayType(T.StringType())),
    T.StructField("avg_rating", T.DoubleType()),
    T.StructField("num_of_reviews", T.IntegerType()),
    T.StructField("price", T.StringType()),
    T.StructField("hours", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("MISC", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    T.StructField("state", T.StringType()),
    T.StructField("url", T.StringType()),
])

PLACE_COLUMNS = [f.name if f.name != "MISC" else "misc" for f in PLACE_FEED_SCHEMA.fields]

# Fields of one review line.  Photo links ("pics") are not part of the typed
# read; profiling looks at them on the raw lines.
REVIEW_FEED_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("gmap_id", T.StringType()),
    T.StructField("resp", T.StructType([
        T.StructField("time", T.LongType()),
        T.StructField("text", T.StringType()),
    ])),
])

REVIEW_COLUMNS = [f.name for f in REVIEW_FEED_SCHEMA.fields]

# The ten category groups, in their canonical order, with the flag column
# each one sets in the category table.
GROUPS = [
    ("Food and Dining", "food_dining"),
    ("Health and Medical", "health_medical"),
    ("Automotive and Transport", "automotive_transport"),
    ("Retail and Shopping", "retail_shopping"),
    ("Beauty and Wellness", "beauty_wellness"),
    ("Home Services and Construction", "home_services_construction"),
    ("Education and Community", "education_community"),
    ("Entertainment and Travel", "entertainment_travel"),
    ("Industry and Manufacturing", "industry_manufacturing"),
    ("Financial and Legal Services", "financial_legal_services"),
]
GROUP_FLAGS = [flag for _, flag in GROUPS]
UNCATEGORIZED = "Uncategorized"

BUSINESS_COLUMNS = [
    "business_id", "name", "description", "address", "county", "city",
    "latitude", "longitude", "avg_rating", "num_of_reviews", "url",
    "is_permanently_closed", "hours", "original_category", "new_category",
]

SILVER_REVIEW_COLUMNS = [
    "review_id", "business_id", "customer_id", "time", "rating", "text",
    "sentiment_score", "sentiment_label", "has_response", "response_latency_hrs",
]

GOLD_REVIEW_COLUMNS = SILVER_REVIEW_COLUMNS + ["date", "month", "year"]

MEASURES = [
    "total_reviews", "positive_count", "neutral_count", "negative_count",
    "positive_pct", "neutral_pct", "negative_pct", "avg_sentiment",
]

# Gold column types: decimals that the serving tables declare.
GOLD_BUSINESS_TYPES = {
    "latitude": T.DecimalType(10, 7),
    "longitude": T.DecimalType(10, 7),
    "avg_rating": T.DecimalType(3, 2),
}
GOLD_BUSINESS_DEFAULTS = {"num_of_reviews": ("0", T.IntegerType()),
                          "is_permanently_closed": ("false", T.BooleanType())}
GOLD_REVIEW_TYPES = {
    "sentiment_score": T.DecimalType(5, 4),
    "response_latency_hrs": T.DecimalType(10, 2),
}

# Gold table names in write order: parents before children.
GOLD_TABLES = ["business", "category", "customer", "review",
               "stats_monthly", "stats_yearly", "stats_total"]

# Child table, its column and the parent table with that key.
FOREIGN_KEYS = [("category", "business_id", "business"), ("review", "business_id", "business"), ("review", "customer_id", "customer"),
                ("stats_monthly", "business_id", "business"), ("stats_yearly", "business_id", "business"),
                ("stats_total", "business_id", "business")]
