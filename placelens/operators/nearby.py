"""The nearest open businesses around every business.

Places are points on a sphere, so cubes in space serve as cells: they know no
date line and no poles.  A search looks into the cube of a place and those around
it.  Once enough neighbours lie within one cube's width, nothing further away can
be nearer; the other places search again with cubes twice as wide, up to the
whole globe.  The first width is taken from the data, so that no cube holds many
places, and only remote places need many rounds.

Places at one spot search once, and only the first few of them can be neighbours.

All joins are merge joins.  Spark expects checkpointed rows to be as few as a share
of the files they came from, and would gather millions of them for a broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelens.config import checkpoint_root

EARTH_KM = 6371.0
#: Cubes of level n are 2 / 2**n wide, in units of the earth's radius: at level 0 all the globe is around, at the last some 12 m.
LAST_LEVEL = 20
#: Places that a cube of the first search may hold.
CROWD = 200

_BITS = 21


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a sphere; exactly 0 for equal coordinates."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), F.lit(2.0))
    part = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def _cube(level: int | Column, step: tuple[Column, Column, Column] | None = None) -> Column:
    """Number of the cube of a level that a spot lies in, or of one beside it."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    width = F.pow(F.lit(2.0), 1 - (F.lit(level) if isinstance(level, int) else level))
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    x, y, z = (F.floor((axis + 1) / width) + 1 + (step[i] if step else 0) for i, axis in enumerate(axes))
    return F.shiftleft(x, 2 * _BITS) + F.shiftleft(y, _BITS) + z


def _first_level(spots: DataFrame) -> int:
    """The widest cubes of which none holds a crowd."""
    levels = spots.select("latitude", "longitude", F.explode(F.sequence(F.lit(0), F.lit(LAST_LEVEL))).alias("level"))
    most = levels.groupBy("level", _cube(F.col("level")).alias("cube")).count().groupBy("level").agg(F.max("count").alias("most"))
    return most.where(F.col("most") <= CROWD).agg(F.min("level")).first()[0] or 0 if spots.count() > CROWD else 0


def nearby_businesses(business: DataFrame, k: int = 5) -> DataFrame:
    """(business_id, rank, nearby_id, distance_km): for every business the ``k``
    nearest others that are not permanently closed, ties by id.  Businesses
    without valid coordinates take no part."""
    checkpoint_root(business.sparkSession)
    valid = lambda c, most: F.col(c).isNotNull() & ~F.isnan(c) & F.col(c).between(-most, most)
    rows = business.where(valid("latitude", 90) & valid("longitude", 180)).select(
        "business_id", (F.col("latitude") + 0.0).alias("latitude"), (F.col("longitude") + 0.0).alias("longitude"), "is_permanently_closed")
    spot = ["latitude", "longitude"]
    # A business finds itself too, so one more is wanted.
    first = Window.partitionBy(*spot).orderBy("business_id")
    open_spots = rows.where(~F.col("is_permanently_closed")).withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1).groupBy(
        *spot).agg(F.array_sort(F.collect_list("business_id")).alias("ids")).checkpoint()
    asking = rows.select(*spot).distinct().checkpoint()

    found = None
    around = F.array(*[F.struct(*[F.lit(d).alias(a) for a, d in zip("xyz", (x, y, z))]) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])
    nearest = Window.partitionBy(*spot).orderBy("km", "nearby_id")
    for level in range(_first_level(open_spots), -1, -1):
        there = open_spots.select(_cube(level).alias("cube"), *[F.col(c).alias(f"to_{c}") for c in spot], "ids")
        visits = asking.withColumn("step", F.explode(around)).withColumn("cube", _cube(level, (F.col("step.x"), F.col("step.y"), F.col("step.z"))))
        km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("to_latitude"), F.col("to_longitude"))
        close = visits.join(there.hint("merge"), "cube").select(*spot, km.alias("km"), F.explode("ids").alias("nearby_id"))
        if level:
            # The straight way through the earth is one cube's width at most.
            close = close.where(F.col("km") <= 2 * EARTH_KM * math.asin(2.0 ** -level) * (1 - 1e-9))
        best = close.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k + 1).groupBy(*spot).agg(
            F.array_sort(F.collect_list(F.struct("km", "nearby_id"))).alias("near")).checkpoint()
        done = best.where(F.size("near") == k + 1) if level else best
        found = done if found is None else found.unionByName(done)
        asking = asking.join(done.hint("merge"), spot, "left_anti").checkpoint()
        if asking.isEmpty():
            break
    others = F.slice(F.filter("near", lambda x: x["nearby_id"] != F.col("business_id")), 1, k)
    return rows.join(found.hint("merge"), spot).select("business_id", F.posexplode(others)).select(
        "business_id", (F.col("pos") + 1).cast("int").alias("rank"), "col.nearby_id", F.col("col.km").alias("distance_km"))
