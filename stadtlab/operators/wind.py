"""Wind at air-quality locations, and pollution by the direction it comes from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stadtlab.operators.nearby import nearest_places
from stadtlab.session import ensure_checkpoint_dir
from stadtlab.sources.sinks import session_settings

SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
#: Hours of many places are dealt out to many small tasks. Such rows compress so well that their size, in files or as
#: sent, says little about the memory they take to sort, group or broadcast.
HOURLY_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.autoBroadcastJoinThreshold": "256k",
}


def sector_of(degrees: Column) -> Column:
    """The sector of 45 degrees around one of eight directions; its lower bound belongs to it."""
    return F.get(F.array(*[F.lit(x) for x in SECTORS]), F.floor(F.pmod(degrees + 22.5, F.lit(360.0)) / 45).cast("int"))


def station_winds(weather: DataFrame) -> DataFrame:
    """Speed and direction per station and time (Standort, time, speed, degrees) where both are valid."""
    value = F.col("Wert")
    speed = F.when((F.col("Parameter") == "WVv") & (value >= 0), value)
    degrees = F.when((F.col("Parameter") == "WD") & value.between(0, 360), value)
    winds = weather.where(F.col("Parameter").isin("WVv", "WD")).groupBy("Standort", F.col("Datum").alias("time"))
    return winds.agg(F.max(speed).alias("speed"), F.max(degrees).alias("degrees")).where("time is not null and speed is not null and degrees is not null")


def wind_rose(no2: DataFrame, winds: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean NO2 and wind speed per location and wind sector.

    ``no2`` has one row per location and time (latitude, longitude, time, no2). Each takes the wind of
    the nearest station that has any at that time. Most hours find it at the station nearest to their
    location among all that ever have wind; only the others are searched hour by hour.
    """
    ensure_checkpoint_dir(no2.sparkSession)
    with session_settings(no2.sparkSession, HOURLY_SETTINGS):
        return by_sector(no2.checkpoint(), winds, stations).checkpoint()


def by_sector(no2: DataFrame, winds: DataFrame, stations: DataFrame) -> DataFrame:
    """The rows of :func:`wind_rose`, by the settings of the session."""
    winds = winds.join(stations.select("Standort", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")), "Standort").checkpoint()
    measured = winds.select("Standort", "time", "speed", "degrees")
    places = winds.select("Standort", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"))
    nearest = nearest_places(no2, places.distinct(), "Standort").drop("distance_km")
    first = no2.join(nearest, ["latitude", "longitude"]).join(measured, ["Standort", "time"], "left").checkpoint()

    missed = first.where("speed is null").select("latitude", "longitude", "time", "no2")
    open_places = winds.select("Standort", "time", F.col("lat").alias("latitude"), F.col("lon").alias("longitude")).join(missed.select("time").distinct(), "time", "left_semi")
    others = nearest_places(missed.join(measured.select("time").distinct(), "time", "left_semi"), open_places, "Standort", ["time"]).drop("distance_km")
    later = missed.join(others, ["latitude", "longitude", "time"]).join(measured, ["Standort", "time"])

    found = first.where("speed is not null").unionByName(later)
    return found.groupBy("latitude", "longitude", sector_of(F.col("degrees")).alias("sector")).agg(
        F.count("*").alias("hours"), F.avg("no2").alias("mean_no2"), F.avg("speed").alias("mean_wind_speed")
    )
