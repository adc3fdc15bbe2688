"""What customers praise and complain about: words that set good and bad reviews apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelens.functions.sizing import broadcast_if_small
from placelens.operators.rollups import group_flags
from placelens.schemas import GROUP_FLAGS


def review_words(review: DataFrame, category: DataFrame, k: int = 20) -> DataFrame:
    """(group_flag, side, rank, word, good_reviews, bad_reviews, gap): per
    category group the ``k`` words whose share of good reviews (4 or 5 stars)
    most exceeds that of bad ones (1 or 2), for side 'praise', and the reverse
    for 'complaint'.

    Words are runs of letters in lower case and count once a review.  Reviews take
    the flags of their business along, and each word is counted for all groups at
    once.  So a task remembers no more than the vocabulary, however many reviews it
    reads, and a word that all reviews hold is no burden."""
    good = F.col("rating") >= 4
    rated = review.where((F.col("rating") != 3) & (F.coalesce("text", F.lit("")) != "")).select("business_id", good.alias("good"), "text")
    kinds = [F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")]
    groups = group_flags(category)
    totals = rated.groupBy("business_id").agg(*kinds).join(groups, "business_id").groupBy("group_flag").agg(
        F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad")).where("all_good > 0 AND all_bad > 0")
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(r"\p{L}+"), F.lit(0)), F.lower))
    flagged = rated.join(category.select("business_id", *GROUP_FLAGS), "business_id").select("good", *GROUP_FLAGS, F.explode(words).alias("word"))
    counted = flagged.groupBy("word").agg(*[F.struct(
        F.lit(flag).alias("group_flag"), F.count_if(F.col(flag) & F.col("good")).alias("good"), F.count_if(F.col(flag) & ~F.col("good")).alias("bad")).alias(flag)
        for flag in GROUP_FLAGS])
    by_group = counted.select("word", F.inline(F.array(*GROUP_FLAGS))).where("good + bad > 0").join(broadcast_if_small(totals), "group_flag")

    # good / all_good - bad / all_bad in whole numbers, rounded half up to 6 places.
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    above = (wide("good") * wide("all_bad") - wide("bad") * wide("all_good")).cast("decimal(31,0)")
    below = (wide("all_good") * wide("all_bad")).cast("decimal(31,0)")
    millionths = F.expr("(2000000 * abs(above) + below) div (2 * below)")
    ranked = by_group.withColumns({"above": above, "below": below}).withColumn("gap", (millionths / 1_000_000).cast("decimal(7,6)")).where("gap > 0").withColumn(
        "side", F.when(F.col("above") > 0, "praise").otherwise("complaint"))
    order = Window.partitionBy("group_flag", "side").orderBy(F.desc("gap"), "word")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "group_flag", "side", "rank", "word", F.col("good").alias("good_reviews"), F.col("bad").alias("bad_reviews"), "gap")
