"""What goes with air pollution: local weather, traffic, and dated policies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stadtlab.operators.nearby import nearest_places
from stadtlab.operators.regression import least_squares
from stadtlab.operators.wind import station_winds, wind_rose
from stadtlab.plans.analysis import DAILY_NO2_SQL, DAILY_TRAFFIC_SQL, daily_city_vehicles, daily_no2, daily_series, no2_traffic_daily_alignment, no2_weather_daily
from stadtlab.plans.common import cleaned_weather, typed_air
from stadtlab.plans.sqlparts import CLEAN_WEATHER_SQL, TYPED_AIR_SQL
from stadtlab.plans.weather import WEATHER_STATION_HOURLY_WIDE_SQL, weather_station_hourly_wide
from stadtlab.sources.tables import read_table

LOCAL_POLLUTANTS = ("nitrogen_dioxide", "ozone", "pm10", "pm2_5")
LOCAL_WEATHER = ("T", "Hr", "WVv", "RainDur")
MODEL_PREDICTORS = ("vehicles", "mean_temperature", "rain_minutes", "mean_wind_speed")
EVENT_WINDOW_DAYS = 365
# Columns of the yearly report and the indicator files that hold them.
FLEET_FIGURES = {"cars": "car_count.csv", "diesel_pct": "diesel.csv", "elektro_pct": "elektro.csv"}


def air_local_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pollution of each air location beside the weather at its nearest station in the same hour.

    Repeated hours of a location are averaged. Hours without weather at that station keep NULLs, as
    do locations without a station or with coordinates out of range.
    """
    air = typed_air(spark, data_dir).where("time is not null and latitude is not null and longitude is not null")
    hourly = air.groupBy("latitude", "longitude", "time").agg(*[F.avg(x).alias(x) for x in LOCAL_POLLUTANTS])
    nearest = nearest_places(air, read_table(spark, data_dir, "weather_stations"), "Standort")
    weather = weather_station_hourly_wide(spark, data_dir).select("Standort", F.col("Datum").alias("time"), *LOCAL_WEATHER)
    joined = hourly.join(nearest, ["latitude", "longitude"], "left").join(weather, ["Standort", "time"], "left")
    return joined.select("latitude", "longitude", "time", *LOCAL_POLLUTANTS, "Standort", "distance_km", *LOCAL_WEATHER)


_KM_SQL = """2 * 6371 * asin(least(1, sqrt(power(sin(radians(s.latitude - p.latitude) / 2), 2)
    + cos(radians(p.latitude)) * cos(radians(s.latitude)) * power(sin(radians(s.longitude - p.longitude) / 2), 2))))"""

AIR_LOCAL_WEATHER_HOURLY_SQL = f"""
WITH h AS (SELECT latitude, longitude, time, {", ".join(f"AVG({x}) AS {x}" for x in LOCAL_POLLUTANTS)} FROM ({TYPED_AIR_SQL})
           WHERE time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2, 3),
d AS (SELECT p.latitude, p.longitude, s.Standort, {_KM_SQL} AS km
      FROM (SELECT DISTINCT latitude, longitude FROM h) p, weather_stations s
      WHERE p.latitude BETWEEN -90 AND 90 AND p.longitude BETWEEN -180 AND 180 AND s.latitude BETWEEN -90 AND 90 AND s.longitude BETWEEN -180 AND 180),
n AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY km, Standort) = 1)
SELECT h.*, n.Standort, n.km AS distance_km, {", ".join(f"w.{x}" for x in LOCAL_WEATHER)}
FROM h LEFT JOIN n ON h.latitude = n.latitude AND h.longitude = n.longitude
LEFT JOIN ({WEATHER_STATION_HOURLY_WIDE_SQL}) w ON w.Standort = n.Standort AND w.Datum = h.time
"""


def no2_traffic_weather_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily NO2 explained by traffic, temperature, rain and wind together, by least squares.

    The coefficient of ``vehicles`` is the part of NO2 that goes with traffic on days of like weather.
    """
    weather = no2_weather_daily(spark, data_dir).drop("no2")
    return least_squares(no2_traffic_daily_alignment(spark, data_dir).join(weather, "day"), "no2", MODEL_PREDICTORS)


def policy_event_effect(spark: SparkSession, data_dir: str, window: int = EVENT_WINDOW_DAYS) -> DataFrame:
    """Mean daily city traffic and NO2 in the ``window`` days before and from each dated event.

    The series are summed up once, day by day. A side of an event is the difference of the running
    totals at its two ends, so no event is paired with its days.
    """
    events = read_table(spark, data_dir, "policy_events").withColumn("series", F.explode(F.array(F.lit("vehicles"), F.lit("nitrogen_dioxide"))))
    ends = [F.date_add("event_date", x) for x in (-window - 1, -1, window - 1)]
    asked = events.select("series", F.explode(F.array(*ends)).alias("day")).distinct()
    rows = daily_series(spark, data_dir).unionByName(asked, allowMissingColumns=True)
    # One row a day and series, and three for each event.
    up_to = Window.partitionBy("series").orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    totals = rows.select("series", "day", "value", F.count("value").over(up_to).alias("days"), F.coalesce(F.sum("value").over(up_to), F.lit(0.0)).alias("total"))
    totals = totals.where("value is null").groupBy("series").agg(F.map_from_entries(F.collect_list(F.struct("day", F.struct("days", "total")))).alias("at"))

    start, middle, end = (F.col("at")[x] for x in ends)
    sides = events.join(totals, "series").select("event_date", "label", "series", *[(b[x] - a[x]).alias(f"{x}_{side}") for side, a, b in (("before", start, middle), ("after", middle, end)) for x in ("days", "total")])
    before, after = (F.try_divide(f"total_{x}", f"days_{x}") for x in ("before", "after"))
    means = sides.withColumns({"mean_before": before, "mean_after": after})
    change = 100 * (F.try_divide("mean_after", "mean_before") - 1)
    return means.select("event_date", "label", "series", "days_before", "days_after", "mean_before", "mean_after", change.alias("change_pct"))


POLICY_EVENT_EFFECT_SQL = f"""
WITH s AS (SELECT 'vehicles' AS series, day, vehicles AS value FROM ({DAILY_TRAFFIC_SQL}) UNION ALL SELECT 'nitrogen_dioxide', day, no2 FROM ({DAILY_NO2_SQL})),
e AS (SELECT row_number() OVER () AS id, event_date, label, series FROM policy_events, (SELECT unnest(['vehicles', 'nitrogen_dioxide']) AS series)),
m AS (SELECT e.id, e.event_date, e.label, e.series,
             COUNT(value) FILTER (WHERE day < event_date) AS days_before, COUNT(value) FILTER (WHERE day >= event_date) AS days_after,
             AVG(value) FILTER (WHERE day < event_date) AS mean_before, AVG(value) FILTER (WHERE day >= event_date) AS mean_after
      FROM e LEFT JOIN s ON s.series = e.series AND s.day BETWEEN e.event_date - {EVENT_WINDOW_DAYS} AND e.event_date + {EVENT_WINDOW_DAYS - 1}
      GROUP BY ALL)
SELECT event_date, label, series, days_before, days_after, mean_before, mean_after, 100 * (mean_after / NULLIF(mean_before, 0) - 1) AS change_pct FROM m
"""


def no2_wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """From which wind directions each air location receives its nitrogen dioxide."""
    air = typed_air(spark, data_dir).where("time is not null and latitude is not null and longitude is not null and nitrogen_dioxide is not null")
    no2 = air.groupBy("latitude", "longitude", "time").agg(F.avg("nitrogen_dioxide").alias("no2"))
    return wind_rose(no2, station_winds(cleaned_weather(spark, data_dir)), read_table(spark, data_dir, "weather_stations"))


NO2_WIND_ROSE_SQL = f"""
WITH p AS (SELECT latitude, longitude, time, AVG(nitrogen_dioxide) AS no2 FROM ({TYPED_AIR_SQL})
           WHERE time IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND nitrogen_dioxide IS NOT NULL GROUP BY 1, 2, 3),
w AS (SELECT Standort, Datum AS time, MAX(Wert) FILTER (WHERE Parameter = 'WVv' AND Wert >= 0) AS speed, MAX(Wert) FILTER (WHERE Parameter = 'WD' AND Wert BETWEEN 0 AND 360) AS degrees
      FROM ({CLEAN_WEATHER_SQL}) GROUP BY 1, 2 HAVING speed IS NOT NULL AND degrees IS NOT NULL),
n AS (SELECT p.*, w.speed, w.degrees
      FROM p JOIN w ON p.time = w.time JOIN weather_stations s ON s.Standort = w.Standort AND s.latitude BETWEEN -90 AND 90 AND s.longitude BETWEEN -180 AND 180
      QUALIFY row_number() OVER (PARTITION BY p.latitude, p.longitude, p.time ORDER BY {_KM_SQL}, s.Standort) = 1)
SELECT latitude, longitude, ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][1 + CAST(floor(((degrees + 22.5) % 360) / 45) AS INTEGER)] AS sector,
       COUNT(*) AS hours, AVG(no2) AS mean_no2, AVG(speed) AS mean_wind_speed
FROM n GROUP BY 1, 2, 3
"""


def yearly_impact_report(spark: SparkSession, data_dir: str, region: int = 0) -> DataFrame:
    """Traffic, air quality, weather and the car fleet of ``region`` side by side, one row per year.

    Each feed is reduced to one row per year first, so that only these are brought together.
    """
    weather = cleaned_weather(spark, data_dir).where(F.col("Parameter").isin("T", "WVv") & F.col("Datum").isNotNull())
    of = {"mean_temperature": "T", "mean_wind_speed": "WVv"}
    daily = weather.groupBy(F.to_date("Datum").alias("day")).agg(*[F.avg(F.when(F.col("Parameter") == p, F.col("Wert"))).alias(x) for x, p in of.items()])
    fleet = read_table(spark, data_dir, "fleet_indicators").where(F.col("BFS_NR") == region)
    value = F.col("INDIKATOR_VALUE")
    parts = [
        daily_city_vehicles(spark, data_dir).groupBy(F.year("day").alias("year")).agg(F.avg("vehicles").alias("mean_vehicles")),
        daily_no2(spark, data_dir).groupBy(F.year("day").alias("year")).agg(F.avg("no2").alias("mean_no2")),
        daily.groupBy(F.year("day").alias("year")).agg(*[F.avg(x).alias(x) for x in of]),
        fleet.groupBy(F.col("INDIKATOR_JAHR").cast("int").alias("year")).agg(*[F.max(F.when(F.col("source_file") == file, value)).alias(x) for x, file in FLEET_FIGURES.items()]),
    ]
    columns = ["mean_vehicles", "mean_no2", *of, *FLEET_FIGURES]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return together.where("year is not null").groupBy("year").agg(*[F.max(x).alias(x) for x in columns]).dropna("all", subset=columns)


YEARLY_IMPACT_REPORT_SQL = f"""
WITH w AS (SELECT CAST(Datum AS DATE) AS day, AVG(Wert) FILTER (WHERE Parameter = 'T') AS t, AVG(Wert) FILTER (WHERE Parameter = 'WVv') AS v
           FROM ({CLEAN_WEATHER_SQL}) WHERE Datum IS NOT NULL GROUP BY 1),
a AS (SELECT year(day) AS year, AVG(vehicles) AS mean_vehicles FROM ({DAILY_TRAFFIC_SQL}) GROUP BY 1),
b AS (SELECT year(day) AS year, AVG(no2) AS mean_no2 FROM ({DAILY_NO2_SQL}) GROUP BY 1),
c AS (SELECT year(day) AS year, AVG(t) AS mean_temperature, AVG(v) AS mean_wind_speed FROM w GROUP BY 1),
d AS (SELECT INDIKATOR_JAHR AS year, {", ".join(f"MAX(INDIKATOR_VALUE) FILTER (WHERE source_file = '{file}') AS {x}" for x, file in FLEET_FIGURES.items())}
      FROM fleet_indicators WHERE BFS_NR = 0 GROUP BY 1)
SELECT CAST(year AS INTEGER) AS year, mean_vehicles, mean_no2, mean_temperature, mean_wind_speed, cars, diesel_pct, elektro_pct
FROM a FULL JOIN b USING (year) FULL JOIN c USING (year) FULL JOIN d USING (year)
WHERE COALESCE(mean_vehicles, mean_no2, mean_temperature, mean_wind_speed, cars, diesel_pct, elektro_pct) IS NOT NULL
"""
