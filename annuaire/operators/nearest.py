"""The nearest of many places on a sphere, by a grid that widens until it's found.

Places become points in space, and space is cut into cubes. Places closer than the side of a
cube are in the same or a neighbouring one, so that only those are compared. Where nothing is
near enough, the cubes grow and only the open places are tried again. Points in space have no
edge at the poles or the date line. At the last size the whole sphere is within reach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

EARTH_KM = 6371.0
# Sides of the cubes in Earth radii: 12 km at first, then wider until one holds the whole sphere.
FIRST_SIDE, GROWTH = 2.0 ** -9, 4.0


def _point() -> list[Column]:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [(F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")]


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two places in degrees."""
    a, b = F.radians(lat1), F.radians(lat2)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def nearest(places: DataFrame, targets: DataFrame) -> DataFrame:
    """The nearest target of each place: ``id, nearest_id, distance_km``; no rows without targets.

    Both tables hold ``id, latitude, longitude`` in degrees as numbers. Of targets at equal
    distance the smallest ``id`` counts. A place that is itself a target is like any other.
    """
    checkpoint_root(places.sparkSession)
    goals = targets.select(F.col("id").alias("nearest_id"), F.col("latitude").alias("to_lat"), F.col("longitude").alias("to_lon"), *_point()) \
        .checkpoint(eager=True)
    left = places.select("id", "latitude", "longitude", *_point()).checkpoint(eager=True)
    found, side = None, FIRST_SIDE
    while not goals.isEmpty() and not left.isEmpty():
        # Cubes next to each other differ by at most one in each direction.
        around = F.sequence(F.lit(-1), F.lit(1))
        cubes = goals.select("nearest_id", "to_lat", "to_lon", *[F.floor(F.col(c) / side).alias(c) for c in "xyz"])
        tried = left.select("id", "latitude", "longitude", *[F.floor(F.col(c) / side).alias(c) for c in "xyz"])
        for c in "xyz":
            tried = tried.withColumn(f"d{c}", F.explode(around)).withColumn(c, F.col(c) + F.col(f"d{c}")).drop(f"d{c}")
        km = distance_km(F.col("latitude"), F.col("longitude"), F.col("to_lat"), F.col("to_lon"))
        best = tried.join(cubes, ["x", "y", "z"]).groupBy("id").agg(F.min(F.struct(km.alias("distance_km"), "nearest_id")).alias("best"))
        # All targets within one side were compared; rounding gets a small margin.
        reach = 2 * EARTH_KM * F.asin(F.lit(min(side / 2, 1.0))) * (1 - 1e-9) if side < 2 else F.lit(float("inf"))
        settled = best.where(F.col("best.distance_km") < reach).select("id", "best.nearest_id", "best.distance_km").checkpoint(eager=True)
        found = settled if found is None else found.unionByName(settled)
        left = left.join(settled, "id", "left_anti").checkpoint(eager=True)
        side *= GROWTH
    none = places.select("id", F.lit(None).cast(dict(targets.dtypes)["id"]).alias("nearest_id"), F.lit(None).cast("double").alias("distance_km"))
    return found if found is not None else none.limit(0)
