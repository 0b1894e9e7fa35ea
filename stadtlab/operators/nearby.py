"""Joining points on the globe with the place nearest to each."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stadtlab.session import ensure_checkpoint_dir

EARTH_KM = 6371.0
#: Side of the smallest cell, as a share of the globe's radius (about 60 m).
LEAST_CELL = 1e-5


def on_globe(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Whether both coordinates are present and in range."""
    return F.coalesce(F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180), F.lit(False))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a sphere of radius ``EARTH_KM`` (haversine formula)."""
    up, across = (F.sin(F.radians(x) / 2) for x in (lat2 - lat1, lon2 - lon1))
    h = up * up + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * across * across
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def with_position(df: DataFrame) -> DataFrame:
    """Add the point on the unit sphere as x, y and z."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return df.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def beside_places(points: DataFrame, homes: DataFrame, cells: Sequence[Column]) -> DataFrame:
    """``points`` with c0, c1 and c2, once for each cell of ``homes`` among their own and those around it.

    Most of the 27 cells never hold a place, so few copies of a point have to be sent.
    """
    for i, c in enumerate(cells):
        points = points.withColumn(f"c{i}", F.explode(F.array(c - 1, c, c + 1)))
    corner = ["c0", "c1", "c2"]
    return points.join(F.broadcast(homes.select(*corner).distinct()), corner, "left_semi")


def nearest_places(points: DataFrame, places: DataFrame, name: str, on: Sequence[str] = ()) -> DataFrame:
    """Each distinct point of ``points`` (latitude, longitude) with the nearest of ``places`` (``name``, latitude, longitude).

    Returns latitude, longitude, ``on``, ``name`` and distance_km; equal distances go to the smallest name.
    Coordinates out of range match nothing, and points without a place are left out. Columns ``on`` of
    both sides must be equal, for instance the hour, to search among the places open in that hour.

    Space is cut into cells. A point is compared with the places of its own cell and of the cells
    around it; a place found within one cell's length is the nearest. Points that find none that near
    are tried again with cells four times as long. So no point meets all places unless all are as
    far away as each other.
    """
    ensure_checkpoint_dir(points.sparkSession)
    key = ["latitude", "longitude", *on]
    left = with_position(points.select(*key).where(on_globe()).distinct()).checkpoint()
    sites = with_position(places.select(name, *key).where(on_globe())).checkpoint()
    span = sites.agg(F.countDistinct("latitude", "longitude").alias("n"), *[(F.max(c) - F.min(c)).alias(c) for c in "xyz"]).first()
    if not span["n"]:
        return left.limit(0).select(*key, F.lit(None).cast(places.schema[name].dataType).alias(name), F.lit(None).cast("double").alias("distance_km"))
    cell = max(LEAST_CELL, max(span["x"], span["y"], span["z"]) / span["n"] ** 0.5)

    found = []
    while True:
        cells = [F.floor(F.col(c) / cell) for c in "xyz"]
        homes = sites.select(F.struct(name, F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).alias("site"), *on, *[c.alias(f"c{i}") for i, c in enumerate(cells)])
        km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("site.lat"), F.col("site.lon"))
        near = beside_places(left, homes, cells).join(homes, [*on, "c0", "c1", "c2"]).groupBy(*key).agg(F.min(F.struct(km.alias("distance_km"), F.col(f"site.{name}").alias(name))).alias("best"))
        # An arc is longer than its chord, so within a cell's length it ends in a neighbouring cell.
        near = near.where(F.lit(cell >= 2) | (F.col("best.distance_km") <= cell * EARTH_KM)).checkpoint()
        found.append(near.select(*key, F.col("best")[name].alias(name), "best.distance_km"))
        left = left.join(near, key, "left_anti").checkpoint()
        if cell >= 2 or left.isEmpty():
            return reduce(DataFrame.union, found)
        cell *= 4
