"""Which businesses are open at a given moment of the week."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.functions.text import WEEKDAYS, WS_CLASS
from placelens.operators.search import weekly_hours

DAY = 24 * 60
_CLOCK = r"(1[0-2]|[1-9])(?::([0-5][0-9]))?"
#: One range without white space: start, AM or PM if given, end, AM or PM.
_RANGE = rf"{_CLOCK}([AP]M)?-{_CLOCK}([AP]M)"


def _minute(hour: Column, minute: Column, half: Column) -> Column:
    """Minutes since midnight of a time on the 12-hour clock."""
    past = F.when(minute == "", 0).otherwise(F.try_to_number(minute, F.lit("99")).cast("int"))
    return F.try_to_number(hour, F.lit("99")).cast("int") % 12 * 60 + past + F.when(half == "PM", DAY // 2).otherwise(0)


def opening_ranges(text: Column) -> Column:
    """The ranges of a day's text, such as '10AM–2PM, 5–9PM', as an array of
    (start, end) in minutes since midnight.  An end not after its start lies on
    the next day, beyond 1440.  Text of any other form gives an empty array."""
    plain = F.upper(F.regexp_replace(F.regexp_replace(text, WS_CLASS, ""), r"[\p{Pd}\x{2212}]", "-"))
    part = lambda item, i: F.regexp_extract(item, _RANGE, i)

    def minutes(item: Column) -> Column:
        start_half = F.when(part(item, 3) == "", part(item, 6)).otherwise(part(item, 3))
        return F.struct(_minute(part(item, 1), part(item, 2), start_half).alias("start"),
                        _minute(part(item, 4), part(item, 5), part(item, 6)).alias("end"))

    next_day = lambda r: F.struct(r["start"], (r["end"] + F.when(r["end"] <= r["start"], DAY).otherwise(0)).alias("end"))
    whole = plain.rlike(rf"^{_RANGE}(,{_RANGE})*$")
    return F.transform(F.transform(F.when(whole, F.split(plain, ",")).otherwise(F.array().cast("array<string>")), minutes), next_day)


def open_businesses(business: DataFrame, weekday: str, time: str) -> DataFrame:
    """(weekday, time, business_id, minutes_left) of the businesses open on
    ``weekday`` (Monday to Sunday) at ``time`` (HH:MM, 24-hour clock).

    ``minutes_left`` counts to the latest end of a range that covers the moment
    and is NULL where the day's text is 'Open 24 hours'.  Ranges of the day before
    count if they run past midnight.  Permanently closed businesses are left out."""
    if weekday not in WEEKDAYS:
        raise ValueError(f"unknown weekday: {weekday!r}")
    if not re.fullmatch(r"([01][0-9]|2[0-3]):[0-5][0-9]", time):
        raise ValueError(f"not a time of the form HH:MM: {time!r}")
    now = int(time[:2]) * 60 + int(time[3:])
    day_before = WEEKDAYS[WEEKDAYS.index(weekday) - 1]

    days = weekly_hours(business.where(~F.col("is_permanently_closed"))).where(F.col("day").isin(weekday, day_before))
    today = F.col("day") == weekday
    moment = F.when(today, now).otherwise(now + DAY)
    covering = F.filter(opening_ranges(F.col("range")), lambda r: (r["start"] <= moment) & (moment < r["end"]))
    left = F.array_max(F.transform(covering, lambda r: r["end"] - moment))
    all_day = today & (F.upper(F.regexp_replace("range", WS_CLASS, "")) == "OPEN24HOURS")
    return (days.select("business_id", left.alias("left"), all_day.alias("all_day"))
            .where(F.col("all_day") | F.col("left").isNotNull())
            .groupBy("business_id").agg(F.max("left").alias("left"), F.bool_or("all_day").alias("all_day"))
            .select(F.lit(weekday).alias("weekday"), F.lit(time).alias("time"), "business_id",
                    F.when(~F.col("all_day"), F.col("left")).cast("int").alias("minutes_left")))
