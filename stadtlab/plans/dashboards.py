"""Dashboard jobs: the weather and air-quality panels, as of a report date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stadtlab.operators import dashboards as ops
from stadtlab.operators.cleaning import AIR_MEASURES
from stadtlab.plans.common import DASHBOARD_STATIONS, as_date, cleaned_weather, month_bounds, typed_air
from stadtlab.plans.sqlparts import CLEAN_WEATHER_SQL, TYPED_AIR_SQL, rounded_mean_sql, rounded_sum_sql
from stadtlab.sources.tables import read_table

POLLUTANT_CHART_MEASURES = ("ozone", "nitrogen_dioxide", "pm2_5", "pm10")


def _weather(spark: SparkSession, data_dir: str, weather: DataFrame | None, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The cleaned weather rows: a curated table when given (as written by the weather load,
    where time filters reach the Parquet scan), else cleaned from the landed rows, pre-filtered
    on the raw time text to a superset of [start, end) so the scan can skip row groups."""
    return weather if weather is not None else cleaned_weather(spark, data_dir, start=start, end=end)


def hourly_temperature_profile(
    spark: SparkSession, data_dir: str, as_of=None, stations: Sequence[str] = DASHBOARD_STATIONS, weather: DataFrame | None = None
) -> DataFrame:
    """Yesterday's mean temperature per hour label for each dashboard station."""
    day = as_date(as_of) - dt.timedelta(days=1)
    return ops.hourly_profile(_weather(spark, data_dir, weather, day, day + dt.timedelta(days=1)), stations, day)


HOURLY_TEMPERATURE_PROFILE_SQL = f"""
WITH w AS ({CLEAN_WEATHER_SQL})
SELECT Standort, strftime(Datum, '%H:00') AS hour, AVG(CASE WHEN Parameter = 'T' THEN Wert END) AS avg_temperature
FROM w WHERE Standort IN ('Zch_Lindenplatz', 'Zch_Ufergasse', 'Zch_Kirchbuehl')
  AND Datum >= TIMESTAMP '2024-12-30 00:00:00' AND Datum < TIMESTAMP '2024-12-31 00:00:00'
GROUP BY 1, 2
"""


def station_daily_extremes(spark: SparkSession, data_dir: str, as_of=None, weather: DataFrame | None = None) -> DataFrame:
    """Yesterday's maximum temperature, humidity and wind speed per station, with its label."""
    day = as_date(as_of) - dt.timedelta(days=1)
    stations = read_table(spark, data_dir, "weather_stations")
    return ops.station_extremes(_weather(spark, data_dir, weather, day, day + dt.timedelta(days=1)), stations, day)


STATION_DAILY_EXTREMES_SQL = f"""
WITH w AS ({CLEAN_WEATHER_SQL}),
a AS (
  SELECT Standort, MAX(CASE WHEN Parameter = 'T' THEN Wert END) AS max_temperature,
         MAX(CASE WHEN Parameter = 'Hr' THEN Wert END) AS max_humidity,
         MAX(CASE WHEN Parameter = 'WVv' THEN Wert END) AS max_wind_speed
  FROM w WHERE Datum >= TIMESTAMP '2024-12-30 00:00:00' AND Datum < TIMESTAMP '2024-12-31 00:00:00'
  GROUP BY Standort)
SELECT a.Standort, s.label, max_temperature, max_humidity, max_wind_speed
FROM a LEFT JOIN weather_stations s ON a.Standort = s.Standort
"""


def current_month_daily_weather(spark: SparkSession, data_dir: str, as_of=None, weather: DataFrame | None = None) -> DataFrame:
    """Per day of as_of's month: mean humidity, total rain minutes and mean wind speed."""
    start, end = month_bounds(as_date(as_of))
    return ops.daily_weather(_weather(spark, data_dir, weather, start, end), start, end)


CURRENT_MONTH_DAILY_WEATHER_SQL = f"""
WITH w AS ({CLEAN_WEATHER_SQL})
SELECT CAST(Datum AS DATE) AS day,
       {rounded_mean_sql("CASE WHEN Parameter = 'Hr' THEN Wert END")} AS avg_humidity,
       {rounded_sum_sql("CASE WHEN Parameter = 'RainDur' THEN Wert END")} AS total_rain_minutes,
       {rounded_mean_sql("CASE WHEN Parameter = 'WVv' THEN Wert END")} AS avg_wind_speed
FROM w WHERE Parameter IN ('Hr', 'RainDur', 'WVv')
  AND Datum >= TIMESTAMP '2024-12-01 00:00:00' AND Datum < TIMESTAMP '2025-01-01 00:00:00'
GROUP BY 1
"""


def pollutant_gauges(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Yesterday's mean ozone, NO2, PM2.5 and PM10 over all locations, as one row."""
    day = as_date(as_of) - dt.timedelta(days=1)
    return ops.pollutant_gauges(typed_air(spark, data_dir, day, day + dt.timedelta(days=1)), day)


POLLUTANT_GAUGES_SQL = f"""
WITH a AS ({TYPED_AIR_SQL})
SELECT AVG(ozone) AS avg_ozone, AVG(nitrogen_dioxide) AS avg_nitrogen_dioxide, AVG(pm2_5) AS avg_pm2_5, AVG(pm10) AS avg_pm10
FROM a WHERE time >= TIMESTAMP '2024-12-30 00:00:00' AND time < TIMESTAMP '2024-12-31 00:00:00'
"""


def daily_pollutant_means(spark: SparkSession, data_dir: str, start=None, end=None, measures: Sequence[str] = POLLUTANT_CHART_MEASURES) -> DataFrame:
    """Daily mean of chosen measures per location over [start, end); by default the report month."""
    default_start, default_end = month_bounds(as_date(None))
    lo, hi = as_date(start, default_start), as_date(end, default_end)
    return ops.daily_pollutants(typed_air(spark, data_dir, lo, hi), measures, lo, hi)


DAILY_POLLUTANT_MEANS_SQL = f"""
WITH a AS ({TYPED_AIR_SQL}),
d AS (
  SELECT latitude, longitude, CAST(time AS DATE) AS day,
         {rounded_mean_sql("ozone")} AS ozone, {rounded_mean_sql("nitrogen_dioxide")} AS nitrogen_dioxide,
         {rounded_mean_sql("pm2_5")} AS pm2_5, {rounded_mean_sql("pm10")} AS pm10
  FROM a WHERE time >= TIMESTAMP '2024-12-01 00:00:00' AND time < TIMESTAMP '2025-01-01 00:00:00'
  GROUP BY 1, 2, 3)
SELECT latitude, longitude, day, 'ozone' AS measure, ozone AS mean_value FROM d
UNION ALL SELECT latitude, longitude, day, 'nitrogen_dioxide', nitrogen_dioxide FROM d
UNION ALL SELECT latitude, longitude, day, 'pm2_5', pm2_5 FROM d
UNION ALL SELECT latitude, longitude, day, 'pm10', pm10 FROM d
"""


def monthly_gas_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean ozone, SO2, CO and NO2 per location over hours where all four are present."""
    return ops.monthly_gases(typed_air(spark, data_dir))


MONTHLY_GAS_MEANS_SQL = f"""
WITH a AS ({TYPED_AIR_SQL})
SELECT latitude, longitude, CAST(date_trunc('month', time) AS TIMESTAMP) AS month,
       {rounded_mean_sql("ozone")} AS avg_ozone, {rounded_mean_sql("sulphur_dioxide")} AS avg_sulphur_dioxide,
       {rounded_mean_sql("carbon_monoxide")} AS avg_carbon_monoxide, {rounded_mean_sql("nitrogen_dioxide")} AS avg_nitrogen_dioxide
FROM a WHERE time IS NOT NULL AND ozone IS NOT NULL AND sulphur_dioxide IS NOT NULL
  AND carbon_monoxide IS NOT NULL AND nitrogen_dioxide IS NOT NULL
GROUP BY 1, 2, 3
"""


def humidity_wind_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean humidity and wind speed over all years and stations."""
    return ops.humidity_wind_history(cleaned_weather(spark, data_dir))


HUMIDITY_WIND_HISTORY_SQL = f"""
WITH w AS ({CLEAN_WEATHER_SQL})
SELECT CAST(Datum AS DATE) AS day,
       {rounded_mean_sql("CASE WHEN Parameter = 'Hr' THEN Wert END")} AS avg_humidity,
       {rounded_mean_sql("CASE WHEN Parameter = 'WVv' THEN Wert END")} AS avg_wind_speed
FROM w WHERE Parameter IN ('Hr', 'WVv') AND Datum IS NOT NULL
GROUP BY 1
"""


def rain_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily total rain minutes over all years and stations."""
    return ops.rain_history(cleaned_weather(spark, data_dir))


RAIN_HISTORY_SQL = f"""
WITH w AS ({CLEAN_WEATHER_SQL})
SELECT CAST(Datum AS DATE) AS day,
       CASE WHEN COUNT(Wert) > 0 THEN {rounded_sum_sql("Wert")} END AS rain_minutes
FROM w WHERE Parameter = 'RainDur' AND Datum IS NOT NULL
GROUP BY 1
"""


def yearly_air_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and value count of every air-quality measure per year."""
    return ops.yearly_means(typed_air(spark, data_dir), AIR_MEASURES)


YEARLY_AIR_MEANS_SQL = f"""
WITH a AS ({TYPED_AIR_SQL})
SELECT year, measure, AVG(value) AS mean_value, COUNT(value) AS value_count FROM (
  SELECT CAST(year(time) AS INTEGER) AS year, measure, value
  FROM (SELECT * FROM a WHERE time IS NOT NULL)
  UNPIVOT INCLUDE NULLS (value FOR measure IN ({", ".join(AIR_MEASURES)}))
) GROUP BY 1, 2
"""
