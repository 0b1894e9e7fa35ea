"""Traffic and pollution analysis on daily series: alignment, scaling, seasons, tests, correlations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stadtlab.operators import series, stats
from stadtlab.operators.cleaning import AIR_MEASURES
from stadtlab.plans.common import cleaned_weather, parsed_traffic, season, typed_air
from stadtlab.plans.sqlparts import CLEAN_WEATHER_SQL, PARSED_TRAFFIC_SQL, TYPED_AIR_SQL

# ------------------------------------------------------------------------------- daily series


def daily_traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per day over the city feed (NULL counts as 0) and the day's row count."""
    city = parsed_traffic(spark, data_dir).filter(F.col("feed") == "city")
    daily = series.period_totals(city, F.col("day"), "AnzFahrzeuge", name="vehicles")
    return daily.select(F.col("_period").alias("day"), "vehicles", "readings")


DAILY_TRAFFIC_SQL = f"""
SELECT day, SUM(COALESCE(AnzFahrzeuge, 0)) AS vehicles, COUNT(*) AS readings
FROM ({PARSED_TRAFFIC_SQL}) WHERE feed = 'city' GROUP BY day
"""
DAILY_TRAFFIC_TOTALS_SQL = DAILY_TRAFFIC_SQL


def daily_no2_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean NO2 over all locations, every calendar day from the first to the last present."""
    return series.resample_daily(typed_air(spark, data_dir), "time", "nitrogen_dioxide", dense=True, name="no2")


DAILY_NO2_DENSE_SQL = f"""
WITH a AS ({TYPED_AIR_SQL}),
d AS (SELECT CAST(time AS DATE) AS day, AVG(nitrogen_dioxide) AS no2 FROM a WHERE time IS NOT NULL GROUP BY 1),
c AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT c.day, d.no2 FROM c LEFT JOIN d ON c.day = d.day
"""
DAILY_NO2_SERIES_SQL = DAILY_NO2_DENSE_SQL
# Days with a daily NO2 value.
DAILY_NO2_SQL = f"SELECT day, no2 FROM ({DAILY_NO2_DENSE_SQL}) WHERE no2 IS NOT NULL"


def daily_no2(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days of :func:`daily_no2_series` that have a value."""
    rows = typed_air(spark, data_dir).filter(F.col("time").isNotNull() & F.col("nitrogen_dioxide").isNotNull())
    return series.resample_daily(rows, "time", "nitrogen_dioxide", name="no2")


def daily_city_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_traffic_totals(spark, data_dir).select("day", "vehicles")


# ------------------------------------------------------------------------------ the flagship


def no2_traffic_daily_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily NO2 beside daily city traffic on the days both exist.

    Both sides are reduced to one row per day before the join, so the join is between two small
    daily tables whatever the size of the facts.
    """
    return series.align_daily(daily_no2(spark, data_dir), daily_city_vehicles(spark, data_dir)).select("day", "no2", "vehicles")


NO2_TRAFFIC_DAILY_ALIGNMENT_SQL = f"""
SELECT n.day, n.no2, t.vehicles FROM ({DAILY_NO2_SQL}) n JOIN ({DAILY_TRAFFIC_SQL}) t ON n.day = t.day
"""


def no2_traffic_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of the aligned daily NO2 and traffic series."""
    aligned = no2_traffic_daily_alignment(spark, data_dir)
    return series.standardize(aligned, ["no2", "vehicles"]).select("day", "no2", "vehicles", "z_no2", "z_vehicles")


NO2_TRAFFIC_STANDARDIZED_SQL = f"""
WITH a AS ({NO2_TRAFFIC_DAILY_ALIGNMENT_SQL}),
m AS (SELECT AVG(no2) AS mn, STDDEV_POP(no2) AS sn, AVG(vehicles) AS mv, STDDEV_POP(vehicles) AS sv FROM a)
SELECT day, no2, vehicles,
       CASE WHEN sn = 0 THEN 0.0 ELSE (no2 - mn) / sn END AS z_no2,
       CASE WHEN sv = 0 THEN 0.0 ELSE (vehicles - mv) / sv END AS z_vehicles
FROM a, m
"""


def no2_traffic_overlap_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly NO2 rows and daily city traffic restricted to the time span both feeds cover."""
    air = typed_air(spark, data_dir).filter(F.col("time").isNotNull() & F.col("nitrogen_dioxide").isNotNull())
    city = parsed_traffic(spark, data_dir).filter(F.col("feed") == "city")
    bounds, air_clip, _ = series.clip_to_overlap(air, "time", city, "ts")
    air_rows = air_clip.filter(F.col("time").between(F.col("start"), F.col("end"))).select(
        F.lit("nitrogen_dioxide").alias("series"), "latitude", "longitude", "time", F.col("nitrogen_dioxide").alias("value")
    )
    daily = daily_traffic_totals(spark, data_dir).crossJoin(F.broadcast(bounds))
    traffic_rows = daily.filter(F.col("day").between(F.to_date("start"), F.to_date("end"))).select(
        F.lit("vehicles").alias("series"),
        F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"),
        F.col("day").cast("timestamp_ntz").alias("time"),
        F.col("vehicles").alias("value"),
    )
    return air_rows.unionByName(traffic_rows)


NO2_TRAFFIC_OVERLAP_CLIP_SQL = f"""
WITH a AS (SELECT * FROM ({TYPED_AIR_SQL}) WHERE time IS NOT NULL AND nitrogen_dioxide IS NOT NULL),
t AS (SELECT * FROM ({PARSED_TRAFFIC_SQL}) WHERE feed = 'city'),
b AS (SELECT greatest((SELECT MIN(time) FROM a), (SELECT MIN(ts) FROM t)) AS s,
             least((SELECT MAX(time) FROM a), (SELECT MAX(ts) FROM t)) AS e)
SELECT 'nitrogen_dioxide' AS series, latitude, longitude, time, nitrogen_dioxide AS value FROM a, b WHERE time BETWEEN s AND e
UNION ALL
SELECT 'vehicles', NULL, NULL, CAST(day AS TIMESTAMP), vehicles FROM ({DAILY_TRAFFIC_SQL}) d, b
WHERE day BETWEEN CAST(s AS DATE) AND CAST(e AS DATE)
"""


# ----------------------------------------------------------------------- seasons and summaries


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily NO2 and daily city vehicles as (series, day, value) rows."""
    no2 = daily_no2(spark, data_dir).select(F.lit("nitrogen_dioxide").alias("series"), "day", F.col("no2").alias("value"))
    veh = daily_city_vehicles(spark, data_dir).select(F.lit("vehicles").alias("series"), "day", F.col("vehicles").alias("value"))
    return no2.unionByName(veh)


def seasonal_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summer and winter means of daily NO2 and daily city traffic, each day weighted once."""
    tagged = daily_series(spark, data_dir).withColumn("season", season("day")).filter(F.col("season").isNotNull())
    return tagged.groupBy("series", "season").agg(F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("days"))


_TWO_SERIES_SQL = f"""
SELECT 'nitrogen_dioxide' AS series, day, no2 AS value FROM ({DAILY_NO2_SQL})
UNION ALL SELECT 'vehicles', day, vehicles FROM ({DAILY_TRAFFIC_SQL})
"""
_SEASON_SQL = "CASE WHEN month(day) IN (6, 7, 8) THEN 'summer' WHEN month(day) IN (12, 1, 2) THEN 'winter' END"

SEASONAL_MEANS_SQL = f"""
SELECT series, season, AVG(value) AS mean_value, COUNT(*) AS days FROM (
  SELECT series, {_SEASON_SQL} AS season, value FROM ({_TWO_SERIES_SQL})
) WHERE season IS NOT NULL GROUP BY 1, 2
"""


def describe_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and quartiles of daily traffic and daily NO2."""
    return stats.describe(daily_series(spark, data_dir), "value", ["series"])


DESCRIBE_MEASURE_SQL = f"""
SELECT series, COUNT(value) AS count, AVG(value) AS mean, STDDEV_SAMP(value) AS std, MIN(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       MAX(value) AS max
FROM ({_TWO_SERIES_SQL}) GROUP BY series
"""


def summer_winter_ttest(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Welch's t-test of summer against winter daily values, for traffic and for NO2."""
    tagged = daily_series(spark, data_dir).withColumn("season", season("day"))
    t = stats.welch_ttest(tagged, "season", "value", "summer", "winter", by=["series"], alpha=alpha)
    return t.select(
        "series",
        F.col("n1").alias("n_summer"),
        F.col("n2").alias("n_winter"),
        F.col("m1").alias("mean_summer"),
        F.col("m2").alias("mean_winter"),
        "t_stat",
        "dof",
        "p_value",
        "significant",
    )


def no2_traffic_lag_correlation(spark: SparkSession, data_dir: str, max_lag: int = 7) -> DataFrame:
    """Pearson correlation of daily traffic on day d with daily NO2 on day d + k, for k = 0..max_lag.

    Each traffic day is repeated once per lag with its target day, then matched to NO2 by an
    equi-join on the day: (lags + 1) times the daily series, never all pairs of days.
    """
    veh = daily_city_vehicles(spark, data_dir).select("day", "vehicles", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"))
    veh = veh.withColumn("target", F.date_add("day", F.col("lag")))
    no2 = daily_no2(spark, data_dir).select(F.col("day").alias("target"), "no2")
    pairs = veh.join(no2, "target", "inner")
    r, n = stats.pearson("no2", "vehicles")
    return pairs.groupBy("lag").agg(r.alias("r"), n.alias("n")).select(F.col("lag").cast("int"), "r", F.col("n").cast("bigint"))


NO2_TRAFFIC_LAG_CORRELATION_SQL = f"""
WITH v AS ({DAILY_TRAFFIC_SQL}), n AS ({DAILY_NO2_SQL}), l AS (SELECT range AS lag FROM range(0, 8))
SELECT CAST(lag AS INTEGER) AS lag, CASE WHEN COUNT(*) >= 2 THEN CORR(no2, vehicles) END AS r, COUNT(*) AS n
FROM v, l JOIN n ON n.day = v.day + CAST(lag AS INTEGER) GROUP BY lag
"""


def _daily_weather_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    w = cleaned_weather(spark, data_dir).filter(F.col("Datum").isNotNull() & F.col("Parameter").isin("T", "RainDur", "WVv"))

    def p(name):
        return F.when(F.col("Parameter") == name, F.col("Wert"))

    return w.groupBy(F.to_date("Datum").alias("day")).agg(
        F.avg(p("T")).alias("mean_temperature"), F.sum(p("RainDur")).alias("rain_minutes"), F.avg(p("WVv")).alias("mean_wind_speed")
    )


_DAILY_WEATHER_SQL = f"""
SELECT CAST(Datum AS DATE) AS day, AVG(CASE WHEN Parameter = 'T' THEN Wert END) AS mean_temperature,
       SUM(CASE WHEN Parameter = 'RainDur' THEN Wert END) AS rain_minutes,
       AVG(CASE WHEN Parameter = 'WVv' THEN Wert END) AS mean_wind_speed
FROM ({CLEAN_WEATHER_SQL}) WHERE Datum IS NOT NULL AND Parameter IN ('T', 'RainDur', 'WVv') GROUP BY 1
"""


def traffic_weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily city traffic beside the day's mean temperature, rain minutes and mean wind speed."""
    veh = daily_city_vehicles(spark, data_dir)
    return veh.join(_daily_weather_measures(spark, data_dir), "day", "left").select(
        "day", "vehicles", "mean_temperature", "rain_minutes", "mean_wind_speed"
    )


TRAFFIC_WEATHER_DAILY_SQL = f"""
SELECT t.day, t.vehicles, w.mean_temperature, w.rain_minutes, w.mean_wind_speed
FROM ({DAILY_TRAFFIC_SQL}) t LEFT JOIN ({_DAILY_WEATHER_SQL}) w ON t.day = w.day
"""


def no2_weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean NO2 beside the day's mean wind speed, mean temperature and rain minutes."""
    no2 = daily_no2(spark, data_dir)
    return no2.join(_daily_weather_measures(spark, data_dir), "day", "left").select(
        "day", "no2", "mean_wind_speed", "mean_temperature", "rain_minutes"
    )


NO2_WEATHER_DAILY_SQL = f"""
SELECT n.day, n.no2, w.mean_wind_speed, w.mean_temperature, w.rain_minutes
FROM ({DAILY_NO2_SQL}) n LEFT JOIN ({_DAILY_WEATHER_SQL}) w ON n.day = w.day
"""


def pollutant_correlation_matrix(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Pairwise Pearson correlation of the 13 measures within one year, all locations pooled."""
    air = typed_air(spark, data_dir, dt.date(year, 1, 1), dt.date(year + 1, 1, 1)).filter(F.col("year") == F.lit(year))
    return stats.correlation_matrix(air, list(AIR_MEASURES))


POLLUTANT_CORRELATION_MATRIX_SQL = f"""
WITH a AS (SELECT * FROM ({TYPED_AIR_SQL}) WHERE year(time) = 2024),
p AS (SELECT x.m AS x, y.m AS y FROM (SELECT unnest([{", ".join(repr(m) for m in AIR_MEASURES)}]) AS m) x,
                                     (SELECT unnest([{", ".join(repr(m) for m in AIR_MEASURES)}]) AS m) y),
l AS (SELECT rid, measure, value FROM (SELECT row_number() OVER () AS rid, * FROM a)
      UNPIVOT (value FOR measure IN ({", ".join(AIR_MEASURES)}))),
pp AS (SELECT lx.measure AS x, ly.measure AS y, lx.value AS vx, ly.value AS vy FROM l lx JOIN l ly ON lx.rid = ly.rid)
SELECT p.x, p.y,
       CASE WHEN COUNT(vx) >= 2 AND VAR_POP(vx) > 0 AND VAR_POP(vy) > 0
            THEN CASE WHEN p.x = p.y THEN 1.0 ELSE CORR(vy, vx) END END AS r,
       COUNT(vx) AS n
FROM p LEFT JOIN pp ON pp.x = p.x AND pp.y = p.y
GROUP BY p.x, p.y
"""


def no2_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly NO2 per location by ISO weekday (1 = Monday) and hour of day, over all years:
    the pollution counterpart of the traffic weekday profile."""
    rows = typed_air(spark, data_dir).filter(F.col("time").isNotNull() & F.col("nitrogen_dioxide").isNotNull())
    weekday = ((F.dayofweek("time") + 5) % 7 + 1).cast("int").alias("weekday")
    return rows.groupBy("latitude", "longitude", weekday, F.hour("time").cast("int").alias("hour")).agg(
        F.avg("nitrogen_dioxide").alias("mean_no2"), F.count(F.lit(1)).alias("readings")
    )


NO2_WEEKDAY_PROFILE_SQL = f"""
SELECT latitude, longitude, CAST(isodow(time) AS INTEGER) AS weekday, CAST(hour(time) AS INTEGER) AS hour,
       AVG(nitrogen_dioxide) AS mean_no2, COUNT(*) AS readings
FROM ({TYPED_AIR_SQL}) WHERE time IS NOT NULL AND nitrogen_dioxide IS NOT NULL GROUP BY 1, 2, 3, 4
"""


def station_weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per counting station: Pearson correlation of its daily vehicles with the day's rain minutes
    and with its mean temperature (pooled over weather stations), over the days both exist."""
    traffic = parsed_traffic(spark, data_dir)
    daily = traffic.groupBy("ZSID", "day").agg(F.sum(F.coalesce(F.col("AnzFahrzeuge"), F.lit(0.0))).alias("vehicles"))
    weather = _daily_weather_measures(spark, data_dir)
    joined = daily.join(weather, "day")
    r_rain, n_rain = stats.pearson("vehicles", "rain_minutes")
    r_temp, n_temp = stats.pearson("vehicles", "mean_temperature")
    return joined.groupBy("ZSID").agg(
        r_rain.alias("r_rain"), n_rain.cast("bigint").alias("n_rain"), r_temp.alias("r_temperature"), n_temp.cast("bigint").alias("n_temperature")
    )


STATION_WEATHER_SENSITIVITY_SQL = f"""
WITH d AS (SELECT ZSID, day, SUM(COALESCE(AnzFahrzeuge, 0)) AS vehicles FROM ({PARSED_TRAFFIC_SQL}) GROUP BY 1, 2),
j AS (SELECT d.ZSID, d.vehicles, w.rain_minutes, w.mean_temperature FROM d JOIN ({_DAILY_WEATHER_SQL}) w ON d.day = w.day)
SELECT ZSID,
       CASE WHEN regr_count(vehicles, rain_minutes) >= 2 AND var_pop(CASE WHEN rain_minutes IS NOT NULL THEN vehicles END) > 0
                 AND var_pop(CASE WHEN vehicles IS NOT NULL THEN rain_minutes END) > 0 THEN corr(vehicles, rain_minutes) END AS r_rain,
       regr_count(vehicles, rain_minutes) AS n_rain,
       CASE WHEN regr_count(vehicles, mean_temperature) >= 2 AND var_pop(CASE WHEN mean_temperature IS NOT NULL THEN vehicles END) > 0
                 AND var_pop(CASE WHEN vehicles IS NOT NULL THEN mean_temperature END) > 0 THEN corr(vehicles, mean_temperature) END AS r_temperature,
       regr_count(vehicles, mean_temperature) AS n_temperature
FROM j GROUP BY ZSID
"""


def no2_traffic_hourly_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly NO2 per location beside the city's vehicles in the same wall-clock hour (NULL counts
    as 0, every row counting), on the hours both exist: the hourly counterpart of the daily
    alignment. Both sides are reduced to one row per hour (and location) before the join."""
    air = typed_air(spark, data_dir).filter(F.col("time").isNotNull() & F.col("nitrogen_dioxide").isNotNull())
    no2 = air.groupBy("latitude", "longitude", F.col("time").alias("hour")).agg(F.avg("nitrogen_dioxide").alias("no2"))
    city = parsed_traffic(spark, data_dir).filter(F.col("feed") == "city")
    vehicles = city.groupBy(F.col("ts").alias("hour")).agg(F.sum(F.coalesce(F.col("AnzFahrzeuge"), F.lit(0.0))).alias("vehicles"))
    return no2.join(vehicles, "hour").select("latitude", "longitude", "hour", "no2", "vehicles")


NO2_TRAFFIC_HOURLY_ALIGNMENT_SQL = f"""
WITH n AS (SELECT latitude, longitude, time AS hour, AVG(nitrogen_dioxide) AS no2 FROM ({TYPED_AIR_SQL})
           WHERE time IS NOT NULL AND nitrogen_dioxide IS NOT NULL GROUP BY 1, 2, 3),
v AS (SELECT ts AS hour, SUM(COALESCE(AnzFahrzeuge, 0)) AS vehicles FROM ({PARSED_TRAFFIC_SQL}) WHERE feed = 'city' GROUP BY 1)
SELECT latitude, longitude, n.hour, no2, vehicles FROM n JOIN v ON n.hour = v.hour
"""
