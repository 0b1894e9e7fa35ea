"""Grading of hourly air quality from 1 (good) to 6 (extremely poor)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Highest value of the grades 1 to 5, in µg/m³; anything above is grade 6.
GRADE_LIMITS = {
    "pm2_5": (10, 20, 25, 50, 75),
    "pm10": (20, 40, 50, 100, 150),
    "nitrogen_dioxide": (40, 90, 120, 230, 340),
    "ozone": (50, 100, 130, 240, 380),
    "sulphur_dioxide": (100, 200, 350, 500, 750),
}
#: Measures graded by their mean over the last 24 hours.
DAY_MEANS = ("pm2_5", "pm10")
#: How far a value may lie above a limit and still count as at it.
TOLERANCE = 1e-6


def grade_of(value: Column, limits: Sequence[float]) -> Column:
    """1 plus the number of limits that ``value`` exceeds."""
    return sum((F.when(value > x + TOLERANCE, 1).otherwise(0) for x in limits), F.lit(1))


def air_index(air: DataFrame, limits: Mapping[str, Sequence[float]] = GRADE_LIMITS) -> DataFrame:
    """The worst grade of any measure per location and time, and the ``pollutant`` that has it.

    Of several, the alphabetically first is named. Measures without a value are ignored; without any,
    both are NULL. Windows hold one location's hours, which the calendar bounds.
    """
    placed = air.where("time is not null and latitude is not null and longitude is not null")
    hourly = placed.groupBy("latitude", "longitude", "time").agg(*[F.avg(x).alias(x) for x in limits])
    minute = F.timestamp_diff("MINUTE", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("time"))
    last_day = Window.partitionBy("latitude", "longitude").orderBy("_minute").rangeBetween(-24 * 60 + 1, 0)
    known = hourly.withColumn("_minute", minute).withColumns({x: F.avg(x).over(last_day) for x in DAY_MEANS if x in limits})
    # The smallest entry has the highest grade, then the first name.
    grades = [F.when(F.col(x).isNotNull(), F.struct((-grade_of(F.col(x), limits[x])).alias("low"), F.lit(x).alias("name"))) for x in limits]
    worst = known.withColumn("_worst", F.array_min(F.array(*grades)))
    return worst.select("latitude", "longitude", "time", (-F.col("_worst.low")).cast("int").alias("grade"), F.col("_worst.name").alias("pollutant"))
