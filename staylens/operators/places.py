"""The nearest place on the globe, found by cells instead of comparing all pairs.

A place is a point on the unit sphere in three dimensions, where neither the date
line nor the poles need special care. Space is cut into cubes of several sizes,
each ``GROWTH`` times as wide as the last. Around a point, a ring is the cube that
holds it and the 26 that touch it. The smallest ring with any target in it bounds
how far the nearest one can be, and the next larger ring surely holds it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
GROWTH = 4.0  # over twice the diagonal of a cube, so the next ring reaches whatever the last one held
SMALLEST = GROWTH ** -6  # of the earth's radius: about 1.6 km
LEVELS = 8  # the widest cubes reach across the whole sphere
_AXES = ("x", "y", "z")


def is_place(latitude: str, longitude: str) -> Column:
    return F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180)


def great_circle_km(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Distance on a sphere of the earth's mean radius."""
    a, b, c, d = (F.radians(name) for name in (lat1, lng1, lat2, lng2))
    half = F.pow(F.sin((c - a) / 2), 2) + F.cos(a) * F.cos(c) * F.pow(F.sin((d - b) / 2), 2)
    return F.asin(F.sqrt(F.least(half, F.lit(1.0)))) * (2 * EARTH_KM)


def _on_sphere(df: DataFrame) -> DataFrame:
    lat, lng = F.radians("latitude"), F.radians("longitude")
    return df.withColumns({"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)})


def _cells(df: DataFrame, ring: bool) -> DataFrame:
    """A row for the cube of size ``level`` around each point, or for all cubes of the ring around it."""
    edge = F.lit(SMALLEST) * F.pow(F.lit(GROWTH), F.col("level"))
    df = df.withColumns({f"c{a}": F.floor(F.col(a) / edge) for a in _AXES})
    if not ring:
        return df
    return reduce(lambda d, a: d.withColumn("step", F.explode(F.lit([-1, 0, 1]))).withColumn(
        f"c{a}", F.col(f"c{a}") + F.col("step")).drop("step"), _AXES, df)


def nearest_places(origins: DataFrame, targets: DataFrame) -> DataFrame:
    """The nearest target of each origin: ``id``, ``nearest_id`` and ``distance_km``.

    Both have columns ``id``, ``latitude`` and ``longitude``, all with a place.
    Targets at equal distances, to the millimetre, give the smallest id. Without
    targets there are no rows.
    """
    cube = ["level", "cx", "cy", "cz"]
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))
    # Of targets at one place only the smallest id can be chosen.
    single = targets.groupBy("latitude", "longitude").agg(F.min("id").alias("nearest_id"))
    filled = _cells(_on_sphere(single).withColumn("level", levels), ring=False)
    points = _on_sphere(origins.select("id", "latitude", "longitude"))
    reach = (_cells(points.withColumn("level", levels), ring=True).join(filled.select(cube).distinct(), cube, "left_semi")
             .groupBy("id").agg(F.least(F.min("level") + 1, F.lit(LEVELS - 1)).alias("level")))
    near = _cells(points.join(reach, "id"), ring=True).join(
        filled.select(*cube, "nearest_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lng")), cube)
    km = great_circle_km("latitude", "longitude", "lat", "lng")
    return near.groupBy("id").agg(F.min(F.struct(F.round(km, 6).alias("rounded"), "nearest_id", km.alias("km"))).alias("n")).select(
        "id", "n.nearest_id", F.col("n.km").alias("distance_km"))
