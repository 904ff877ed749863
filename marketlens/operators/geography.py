"""Neighbours on the globe, found by cells instead of comparing all pairs.

Points are placed in a cubic grid through the sphere. A straight line is never longer than
the way over the ground, so whatever lies within a cell's width is in the cell itself or one
next to it, at the poles and across the date line too.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize

EARTH_RADIUS = 6_371_000.0


def great_circle(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Metres over the ground between two places given in degrees."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    h = F.sin((b - a) / 2) ** 2 + F.cos(a) * F.cos(b) * F.sin((F.radians(lng_b) - F.radians(lng_a)) / 2) ** 2
    return 2 * EARTH_RADIUS * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def _cell(width: float) -> list[Column]:
    """Grid coordinates of the columns ``lat`` and ``lng``."""
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    return [F.floor(axis * (EARTH_RADIUS / width)).alias(f"_c{i}") for i, axis in enumerate(axes)]


def _neighbours(asking: DataFrame, places: DataFrame, width: float) -> DataFrame:
    """Pairs of a place that asks and another of its group at most ``width`` metres (``_m``) away."""
    own = asking.select("_group", "lat", "lng", *_cell(width))
    steps = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    for i in range(3):
        own = own.select("*", F.explode(steps).alias("_d")).withColumn(f"_c{i}", F.col(f"_c{i}") + F.col("_d")).drop("_d")
    other = places.select("_group", F.col("lat").alias("_lat"), F.col("lng").alias("_lng"), "_n", "_k", "_v", *_cell(width))
    distance = great_circle(*[F.col(c) for c in ("lat", "lng", "_lat", "_lng")])
    # Each place asks in 27 cells, which Spark's size estimate leaves out: sent to every task, they would fill the memory.
    pairs = own.hint("merge").join(other, ["_group", "_c0", "_c1", "_c2"]).filter("lat != _lat or lng != _lng")
    return pairs.withColumn("_m", distance).filter(F.col("_m") <= width)


def around(points: DataFrame, radius: float, by: str, value: str, lat: str = "lat", lng: str = "lng") -> DataFrame:
    """``points`` with ``near``, the number of other points of the same ``by`` value at most ``radius`` metres
    away, ``near_mean``, the mean of their ``value``, and ``nearest``, the metres to the closest one at any distance.

    Points at one place are summed up first, so a building with very many of them costs others no more than
    one. The nearest is looked for in cells as wide as ``radius``, then, for places without any, in wider and wider
    cells. Those that still ask stand far apart by then, so no search compares crowds with crowds.
    A point alone in its group has a NULL ``nearest``; one without a place has neither neighbours nor a ``nearest``.
    """
    group = F.struct(F.col(by).alias("by"))  # equal also where ``by`` is NULL
    places = materialize(points.filter(F.col(lat).isNotNull() & F.col(lng).isNotNull()).groupBy(
        group.alias("_group"), F.col(lat).alias("lat"), F.col(lng).alias("lng")).agg(
        F.count(F.lit(1)).alias("_n"), F.count(value).alias("_k"), F.sum(value).alias("_v")))
    place = ["_group", "lat", "lng"]
    found = materialize(places.select(*place, F.col("_n").alias("_own")).join(
        _neighbours(places, places, radius).groupBy(*place).agg(
            F.sum("_n").alias("_n"), F.sum("_k").alias("_k"), F.sum("_v").alias("_v"), F.min("_m").alias("_m")), place, "left"))
    several = places.groupBy("_group").agg(F.count(F.lit(1)).alias("_places")).filter("_places > 1").select("_group")
    asking = found.filter("_m is null and _own = 1").select(*place).join(several, "_group", "left_semi")
    nearest = found.filter("_m is not null").select(*place, "_m")
    width = radius
    while width < 2 * math.pi * EARTH_RADIUS and not asking.isEmpty():
        width *= 4
        step = materialize(asking.join(_neighbours(asking, places, width).groupBy(*place).agg(F.min("_m").alias("_m")), place, "left"))
        nearest = nearest.unionByName(step.filter("_m is not null"))
        asking = step.filter("_m is null").select(*place)
    sums = found.drop("_m").join(nearest, place, "left").join(
        places.select(*place, F.col("_k").alias("_own_k"), F.col("_v").alias("_own_v")), place)

    def with_own(others: str, own: str) -> Column:
        return F.coalesce(F.col(others), F.lit(0)) + F.coalesce(F.col(own), F.lit(0))

    k = with_own("_k", "_own_k") - F.col(value).isNotNull().cast("int")
    v = with_own("_v", "_own_v") - F.coalesce(F.col(value), F.lit(0.0))
    keyed = points.withColumns({"_group": group, "_lat": F.col(lat), "_lng": F.col(lng)})
    sums = sums.withColumnsRenamed({"lat": "_lat", "lng": "_lng"})
    return keyed.join(sums, ["_group", "_lat", "_lng"], "left").withColumns({
        "near": F.greatest(with_own("_n", "_own") - 1, F.lit(0)),
        "near_mean": F.when(k > 0, v / k),
        "nearest": F.when(F.col("_own") > 1, 0.0).otherwise(F.col("_m")),
    }).select(*points.columns, "near", "near_mean", "nearest")
