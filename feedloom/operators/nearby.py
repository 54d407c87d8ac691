"""Neighbours on the globe: how many are near, and which one is nearest, however far.

Places are points in space on a sphere of radius 1, where boxes have no seams
at the poles or the date line.  Two places can only be neighbours if they share
a tag.  Near ones are found by joining places with the boxes around them.  For
the others the boxes of a tag are searched from large to small, leaving out
each box that is farther away than another one certainly holds a neighbour.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.session import written

RADIUS_KM = 6371.0088
LEVELS = range(2, 17, 2)
"""Halvings of the axes at which boxes are searched; the last boxes are about 200 metres wide."""
AXES = ("x", "y", "z")


def great_circle_km(a: str, b: str) -> Column:
    """Distance of two columns with fields ``latitude`` and ``longitude``."""
    rad = lambda side, name: F.radians(F.col(f"{side}.{name}"))
    half = lambda name: F.pow(F.sin((rad(a, name) - rad(b, name)) / 2), F.lit(2))
    part = half("latitude") + F.cos(rad(a, "latitude")) * F.cos(rad(b, "latitude")) * half("longitude")
    return 2 * RADIUS_KM * F.asin(F.least(F.sqrt(part), F.lit(1.0)))


def _sum(terms) -> Column:
    return reduce(add, terms)


def _spots(places: DataFrame) -> DataFrame:
    """Places with equal coordinates and tags as one: its smallest two ids, their number ``n`` and the point."""
    tags = F.array_sort(F.array_distinct("tags")).alias("tags")
    lat, lon = F.radians("latitude"), F.radians("longitude")
    rows = written(places.select("id", "latitude", "longitude", tags), "places")
    spot = ["latitude", "longitude", "tags"]
    firsts = rows.groupBy(*spot).agg(F.min("id").alias("first"), F.count("*").alias("n"))
    members = rows.join(firsts.where("n > 1"), spot).where("id > first")
    seconds = members.groupBy("first").agg(F.min("id").alias("second"))
    return written(firsts.join(seconds, "first", "left").select(
        "first", "second", "n", *spot, (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")), "spots")


def _near(spots: DataFrame, km: float) -> DataFrame:
    """Per ``first`` the number of places ``near`` at other spots, and the ``nearest`` one (distance and id)."""
    size = 2 * math.sin(km / RADIUS_KM / 2) * (1 + 1e-9)
    inside = {axis: F.col(axis) / size - F.floor(F.col(axis) / size) for axis in AXES}
    steps = F.array(*[F.struct(F.lit(s).alias("step"), gap.alias("gap")) for s, gap in ((-1, F.lit(None)), (0, F.lit(0.0)), (1, F.lit(None)))])
    around = spots.select("*", F.explode("tags").alias("tag"))
    for axis in AXES:
        gap = F.when(F.col("s.step") == -1, inside[axis]).when(F.col("s.step") == 1, 1 - inside[axis]).otherwise(0.0)
        around = around.withColumn("s", F.explode(steps)).withColumn(f"gap_{axis}", gap).withColumn(
            f"box_{axis}", F.floor(F.col(axis) / size) + F.col("s.step")).drop("s")
    around = around.where(_sum(F.col(f"gap_{axis}") * F.col(f"gap_{axis}") for axis in AXES) <= 1)
    point = F.struct("first", "n", "latitude", "longitude", "tags")
    boxes = [f"box_{axis}" for axis in AXES]
    other = spots.select(point.alias("b"), F.explode("tags").alias("tag"), *[F.floor(F.col(axis) / size).alias(f"box_{axis}") for axis in AXES])
    # Spots that share several tags meet for each of them and count for the first.
    counts = (F.col("a.first") != F.col("b.first")) & (F.array_min(F.array_intersect("a.tags", "b.tags")) == F.col("tag"))
    pairs = around.select(point.alias("a"), "tag", *boxes).join(other, ["tag", *boxes]).where(counts).select(
        F.col("a.first").alias("first"), F.col("b.n").alias("n"), F.struct(great_circle_km("a", "b").alias("km"), F.col("b.first").alias("id")).alias("found"))
    return pairs.where(F.col("found.km") <= km).groupBy("first").agg(F.sum("n").alias("near"), F.min("found").alias("nearest"))


def _farther(alone: DataFrame, spots: DataFrame) -> DataFrame:
    """Per ``first`` of the spots ``alone`` the ``nearest`` place at another spot, at any distance."""
    box = lambda level: F.struct(*[F.least(F.floor((F.col(axis) + 1) * 2 ** (level - 1)), F.lit(2 ** level - 1)).cast("int").alias(axis) for axis in AXES])
    tagged = spots.select("*", F.explode("tags").alias("tag"))
    search = alone.select("first", *AXES, "latitude", "longitude", F.explode("tags").alias("tag"), F.lit(None).alias("within"))
    for level in LEVELS:
        first = level == LEVELS[0]
        within = F.lit(0) if first else F.struct(*[F.shiftright(F.col(f"box.{axis}"), 2).alias(axis) for axis in AXES])
        boxes = tagged.groupBy("tag", box(level).alias("box")).agg(F.count("*").alias("spots")).withColumn("within", within)
        if first:
            search = search.withColumn("within", F.lit(0))
        low = {axis: F.col(f"box.{axis}") * 2.0 ** (1 - level) - 1 for axis in AXES}
        nearer = {axis: F.greatest(low[axis] - F.col(axis), F.col(axis) - low[axis] - 2.0 ** (1 - level), F.lit(0.0)) for axis in AXES}
        farther = {axis: F.greatest(F.abs(F.col(axis) - low[axis]), F.abs(F.col(axis) - low[axis] - 2.0 ** (1 - level))) for axis in AXES}
        others = F.col("spots") > F.when(F.col("box") == box(level), 1).otherwise(0)
        joined = search.join(boxes, ["tag", "within"]).where(others).withColumns(
            {"least": _sum(nearer[axis] * nearer[axis] for axis in AXES), "most": _sum(farther[axis] * farther[axis] for axis in AXES)})
        bound = F.min("most").over(Window.partitionBy("first"))
        search = joined.withColumn("bound", bound).where(F.col("least") <= F.col("bound") * (1 + 1e-9)).select(
            "first", *AXES, "latitude", "longitude", "tag", F.col("box").alias("within"))
    point = F.struct("first", "latitude", "longitude")
    found = search.select(point.alias("a"), "tag", "within").join(tagged.select(point.alias("b"), "tag", box(LEVELS[-1]).alias("within")), ["tag", "within"])
    return found.where("a.first <> b.first").groupBy("a.first").agg(
        F.min(F.struct(great_circle_km("a", "b").alias("km"), F.col("b.first").alias("id"))).alias("nearest"))


def neighbours(places: DataFrame, km: float) -> DataFrame:
    """Per ``id`` the number of neighbours ``within`` a distance, and ``nearest_id`` and ``nearest_km``.

    ``places`` has a unique ``id``, ``latitude`` and ``longitude`` in degrees,
    and ``tags``.  Neighbours share at least one tag.  Of several at the
    smallest distance the one with the smallest id is named; without any, both
    columns are null.  Places at one point with the same tags are searched as one.
    """
    spots = _spots(places)
    near = written(spots.join(_near(spots, km), "first", "left"), "near_spots")
    alone = near.where("near is null and n = 1 and size(tags) > 0")
    far = _farther(alone, spots).withColumnRenamed("nearest", "far")
    tagged = F.size("tags") > 0
    found = near.join(far, "first", "left").select(
        *["latitude", "longitude", F.col("tags").alias("sorted")], "first", F.when(tagged, F.col("second")).alias("second"),
        (F.coalesce("near", F.lit(0)) + F.when(tagged, F.col("n") - 1).otherwise(0)).alias("within"), F.coalesce("nearest", "far").alias("other"))
    same = F.when(F.col("id") == F.col("first"), F.col("second")).otherwise(F.when(F.col("second").isNotNull(), F.col("first")))
    here = F.when(same.isNotNull(), F.struct(F.lit(0.0).alias("km"), same.alias("id")))
    return places.select("id", "latitude", "longitude", F.array_sort(F.array_distinct("tags")).alias("sorted")).join(
        found, ["latitude", "longitude", "sorted"]).select("id", "within", F.least(here, "other").alias("nearest")).select(
        "id", "within", F.col("nearest.id").alias("nearest_id"), F.col("nearest.km").alias("nearest_km"))
