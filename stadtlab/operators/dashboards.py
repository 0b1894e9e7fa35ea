"""Dashboard aggregates over the cleaned weather and typed air tables.

Conditional aggregates (``avg(when(Parameter == 'T', Wert))``) fuse every parameter and station of
a panel into one aggregation with one shuffle; partial aggregation happens map-side, so a busy
station or day costs no more than its share of the scan. Rounded figures are rounded half away
from zero from the exact mean (see :func:`stadtlab.functions.exact_rounded_mean`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stadtlab.functions import exact_rounded_mean, exact_rounded_sum, hour_label
from stadtlab.functions.timecols import within


def _param(name: str):
    return F.when(F.col("Parameter") == F.lit(name), F.col("Wert"))


def hourly_profile(weather: DataFrame, stations: Sequence[str], day: dt.date, parameter: str = "T") -> DataFrame:
    """Mean of ``parameter`` per station and 'HH:00' label on ``day``; an hour holding only other
    parameters still appears, with NULL."""
    rows = weather.filter(F.col("Standort").isin(*stations) & within("Datum", day, day + dt.timedelta(days=1)))
    return rows.groupBy("Standort", hour_label("Datum").alias("hour")).agg(F.avg(_param(parameter)).alias("avg_temperature"))


def station_extremes(weather: DataFrame, stations: DataFrame, day: dt.date) -> DataFrame:
    """Maximum temperature, humidity and wind speed per station on ``day``, with its display label."""
    rows = weather.filter(within("Datum", day, day + dt.timedelta(days=1)))
    agg = rows.groupBy("Standort").agg(
        F.max(_param("T")).alias("max_temperature"),
        F.max(_param("Hr")).alias("max_humidity"),
        F.max(_param("WVv")).alias("max_wind_speed"),
    )
    labels = stations.select("Standort", "label")
    return agg.join(labels, "Standort", "left").select(
        "Standort", "label", "max_temperature", "max_humidity", "max_wind_speed"
    )


def daily_weather(weather: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per day in [start, end): mean humidity, total rain minutes and mean wind speed, pooled over stations."""
    rows = weather.filter(F.col("Parameter").isin("Hr", "RainDur", "WVv") & within("Datum", start, end))
    return rows.groupBy(F.to_date("Datum").alias("day")).agg(
        exact_rounded_mean(_param("Hr")).alias("avg_humidity"),
        exact_rounded_sum(_param("RainDur")).alias("total_rain_minutes"),
        exact_rounded_mean(_param("WVv")).alias("avg_wind_speed"),
    )


def pollutant_gauges(air: DataFrame, day: dt.date) -> DataFrame:
    """One row of means of ozone, NO2, PM2.5 and PM10 on ``day``; a global aggregate, so an empty
    day still gives one row of NULLs."""
    rows = air.filter(within("time", day, day + dt.timedelta(days=1)))
    return rows.agg(
        F.avg("ozone").alias("avg_ozone"),
        F.avg("nitrogen_dioxide").alias("avg_nitrogen_dioxide"),
        F.avg("pm2_5").alias("avg_pm2_5"),
        F.avg("pm10").alias("avg_pm10"),
    )


def daily_pollutants(air: DataFrame, measures: Sequence[str], start: dt.date, end: dt.date) -> DataFrame:
    """Daily rounded mean of each measure per location in [start, end), one row per measure."""
    rows = air.filter(within("time", start, end))
    wide = rows.groupBy("latitude", "longitude", F.to_date("time").alias("day")).agg(
        *[exact_rounded_mean(m).alias(m) for m in measures]
    )
    return wide.unpivot(["latitude", "longitude", "day"], list(measures), "measure", "mean_value")


def monthly_gases(air: DataFrame, gases: Sequence[str] = ("ozone", "sulphur_dioxide", "carbon_monoxide", "nitrogen_dioxide")) -> DataFrame:
    """Monthly rounded means per location over the hours where every listed gas is present."""
    complete = air.filter(F.col("time").isNotNull())
    for g in gases:
        complete = complete.filter(F.col(g).isNotNull())
    month = F.trunc(F.to_date("time"), "month").cast("timestamp_ntz")
    return complete.groupBy("latitude", "longitude", month.alias("month")).agg(
        *[exact_rounded_mean(g).alias(f"avg_{g}") for g in gases]
    )


def humidity_wind_history(weather: DataFrame) -> DataFrame:
    rows = weather.filter(F.col("Parameter").isin("Hr", "WVv") & F.col("Datum").isNotNull())
    return rows.groupBy(F.to_date("Datum").alias("day")).agg(
        exact_rounded_mean(_param("Hr")).alias("avg_humidity"),
        exact_rounded_mean(_param("WVv")).alias("avg_wind_speed"),
    )


def rain_history(weather: DataFrame) -> DataFrame:
    rows = weather.filter((F.col("Parameter") == "RainDur") & F.col("Datum").isNotNull())
    return rows.groupBy(F.to_date("Datum").alias("day")).agg(exact_rounded_sum("Wert").alias("rain_minutes"))


def yearly_means(air: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Mean and value count of every measure per year of ``time``, in long form."""
    rows = air.filter(F.col("time").isNotNull())
    aggs = []
    for m in measures:
        aggs += [F.avg(m).alias(f"{m}__mean"), F.count(m).alias(f"{m}__count")]
    wide = rows.groupBy(F.year("time").alias("year")).agg(*aggs)
    pairs = ", ".join(f"'{m}', `{m}__mean`, `{m}__count`" for m in measures)
    return wide.selectExpr("year", f"stack({len(measures)}, {pairs}) AS (measure, mean_value, value_count)")
