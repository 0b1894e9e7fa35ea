"""Time-series jobs on daily traffic per measuring site and on daily and hourly NO2."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stadtlab.operators import timeseries as ts
from stadtlab.operators.traffic import site_daily_series
from stadtlab.plans.analysis import DAILY_NO2_SQL, DAILY_TRAFFIC_SQL, daily_city_vehicles, daily_no2
from stadtlab.plans.common import parsed_traffic, season, typed_air
from stadtlab.plans.sqlparts import PARSED_TRAFFIC_SQL, TYPED_AIR_SQL

_SITE_DAILY_SQL = f"SELECT MSID, day, SUM(COALESCE(AnzFahrzeuge, 0)) AS vehicles FROM ({PARSED_TRAFFIC_SQL}) GROUP BY 1, 2"


def site_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measuring site and day: vehicles with NULL as 0, every row counting."""
    return site_daily_series(parsed_traffic(spark, data_dir))


def traffic_rolling_mean_30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-row trailing mean of daily traffic for every measuring site."""
    return ts.rolling_mean(site_daily(spark, data_dir), ["MSID"], "day", "vehicles", 30, "rolling_30")


TRAFFIC_ROLLING_MEAN_30_SQL = f"""
SELECT MSID, day, vehicles,
       CASE WHEN COUNT(vehicles) OVER w = 30 THEN AVG(vehicles) OVER w END AS rolling_30
FROM ({_SITE_DAILY_SQL}) WINDOW w AS (PARTITION BY MSID ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""


def traffic_linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of daily traffic against row position per site, with fitted values."""
    out = ts.linear_trend(site_daily(spark, data_dir), ["MSID"], "day", "vehicles")
    return out.select("MSID", "day", "i", "vehicles", "slope", "intercept", "fitted")


TRAFFIC_LINEAR_TREND_SQL = f"""
WITH s AS (SELECT MSID, day, row_number() OVER (PARTITION BY MSID ORDER BY day) - 1 AS i, vehicles FROM ({_SITE_DAILY_SQL})),
f AS (SELECT MSID, CASE WHEN COUNT(*) > 1 THEN regr_slope(vehicles, i) END AS slope,
             CASE WHEN COUNT(*) > 1 THEN regr_intercept(vehicles, i) END AS intercept FROM s GROUP BY MSID)
SELECT s.MSID, day, i, vehicles, slope, intercept, intercept + slope * i AS fitted FROM s JOIN f USING (MSID)
"""


def traffic_seasonal_decomposition(spark: SparkSession, data_dir: str, period: int = 365) -> DataFrame:
    """Additive decomposition of daily traffic per site into trend, seasonal and residual."""
    out = ts.seasonal_decompose(site_daily(spark, data_dir), ["MSID"], "day", "vehicles", period)
    return out.select("MSID", "day", "vehicles", "trend", "seasonal", "residual")


def decomposition_sql(period: int = 365) -> str:
    """Reference SQL of :func:`traffic_seasonal_decomposition` for a period."""
    h = period // 2
    if period % 2:
        trend = f"AVG(vehicles) OVER (PARTITION BY MSID ORDER BY day ROWS BETWEEN {h} PRECEDING AND {h} FOLLOWING)"
    else:
        trend = (
            f"(SUM(vehicles) OVER (PARTITION BY MSID ORDER BY day ROWS BETWEEN {h} PRECEDING AND {h} FOLLOWING)"
            f" - 0.5 * lag(vehicles, {h}) OVER (PARTITION BY MSID ORDER BY day)"
            f" - 0.5 * lead(vehicles, {h}) OVER (PARTITION BY MSID ORDER BY day)) / {period}"
        )
    return f"""
WITH s AS (SELECT MSID, day, vehicles, row_number() OVER (PARTITION BY MSID ORDER BY day) - 1 AS i,
                  COUNT(*) OVER (PARTITION BY MSID) AS n, {trend} AS tr FROM ({_SITE_DAILY_SQL})),
t AS (SELECT *, CASE WHEN i >= {h} AND i + {h} <= n - 1 AND n >= {2 * period} THEN tr END AS trend, i % {period} AS ph FROM s),
p AS (SELECT MSID, ph, AVG(vehicles - trend) AS pm FROM t GROUP BY 1, 2),
c AS (SELECT MSID, AVG(pm) AS centre FROM p GROUP BY 1)
SELECT t.MSID, day, vehicles, trend, CASE WHEN n >= {2 * period} THEN pm - centre END AS seasonal,
       vehicles - trend - (pm - centre) AS residual
FROM t JOIN p ON t.MSID = p.MSID AND t.ph = p.ph JOIN c ON t.MSID = c.MSID
"""


TRAFFIC_SEASONAL_DECOMPOSITION_SQL = decomposition_sql(365)


def traffic_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation of daily traffic at every lag per site, with 95% and 99% bands."""
    acf = ts.autocorrelation_all_lags(site_daily(spark, data_dir), ["MSID"], "day", "vehicles")
    return acf.select(
        "MSID",
        "lag",
        "acf",
        (F.lit(ts.Z95) / F.sqrt(F.col("n"))).alias("band95"),
        (F.lit(ts.Z99) / F.sqrt(F.col("n"))).alias("band99"),
    )


TRAFFIC_AUTOCORRELATION_SQL = f"""
WITH s AS (SELECT MSID, vehicles - AVG(vehicles) OVER (PARTITION BY MSID) AS d,
                  row_number() OVER (PARTITION BY MSID ORDER BY day) - 1 AS i, COUNT(*) OVER (PARTITION BY MSID) AS n
           FROM ({_SITE_DAILY_SQL})),
ss AS (SELECT MSID, SUM(d * d) AS ss, MAX(n) AS n FROM s GROUP BY 1),
l AS (SELECT MSID, ss, n, CAST(unnest(range(1, n + 1)) AS BIGINT) AS lag FROM ss),
num AS (SELECT a.MSID, b.i - a.i AS lag, SUM(a.d * b.d) AS num FROM s a JOIN s b ON a.MSID = b.MSID AND b.i > a.i GROUP BY 1, 2)
SELECT l.MSID, CAST(l.lag AS INTEGER) AS lag, CASE WHEN ss > 0 THEN COALESCE(num, 0) / ss END AS acf,
       1.959964 / sqrt(n) AS band95, 2.575829 / sqrt(n) AS band99
FROM l LEFT JOIN num ON l.MSID = num.MSID AND l.lag = num.lag
"""


def traffic_seasonal_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-row trailing mean of daily city traffic within summers and within winters."""
    daily = daily_city_vehicles(spark, data_dir).withColumn("season", season("day")).filter(F.col("season").isNotNull())
    return ts.rolling_mean(daily, ["season"], "day", "vehicles", 30, "rolling_30").select("season", "day", "vehicles", "rolling_30")


TRAFFIC_SEASONAL_ROLLING_MEAN_SQL = f"""
SELECT season, day, vehicles, CASE WHEN COUNT(vehicles) OVER w = 30 THEN AVG(vehicles) OVER w END AS rolling_30
FROM (SELECT CASE WHEN month(day) IN (6, 7, 8) THEN 'summer' WHEN month(day) IN (12, 1, 2) THEN 'winter' END AS season, day, vehicles
      FROM ({DAILY_TRAFFIC_SQL})) WHERE season IS NOT NULL
WINDOW w AS (PARTITION BY season ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""


def no2_autocorrelation(spark: SparkSession, data_dir: str, max_lag: int = 365) -> DataFrame:
    """Autocorrelation of daily NO2 for lags 1..max_lag with Bartlett's 95% band."""
    acf = ts.autocorrelation(daily_no2(spark, data_dir), [], "day", "no2", max_lag)
    return ts.bartlett_band(acf).select("lag", "acf", "band95")


NO2_AUTOCORRELATION_SQL = f"""
WITH s AS (SELECT no2 - AVG(no2) OVER () AS d, row_number() OVER (ORDER BY day) - 1 AS i, COUNT(*) OVER () AS n FROM ({DAILY_NO2_SQL})),
ss AS (SELECT SUM(d * d) AS ss, MAX(n) AS n FROM s),
l AS (SELECT range AS lag FROM range(1, 366)),
num AS (SELECT b.i - a.i AS lag, SUM(a.d * b.d) AS num FROM s a JOIN s b ON b.i > a.i AND b.i - a.i <= 365 GROUP BY 1),
r AS (SELECT CAST(l.lag AS INTEGER) AS lag, CASE WHEN ss > 0 THEN COALESCE(num, 0) / ss END AS acf, n FROM l CROSS JOIN ss LEFT JOIN num ON l.lag = num.lag)
SELECT lag, acf, 1.959964 * sqrt((1 + 2 * COALESCE(SUM(acf * acf) OVER (ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) AS band95
FROM r
"""


def no2_partial_autocorrelation(spark: SparkSession, data_dir: str, max_lag: int = 30) -> DataFrame:
    """Yule-Walker partial autocorrelation of daily NO2 for lags 1..max_lag with a 95% band."""
    acf = ts.autocorrelation(daily_no2(spark, data_dir), [], "day", "no2", max_lag)
    pacf = ts.partial_autocorrelation(acf)
    return pacf.select(F.col("lag").cast("int"), "pacf", (F.lit(ts.Z95) / F.sqrt(F.col("n"))).alias("band95"))


def no2_rolling_7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row trailing mean of hourly NO2 per location, shorter frames allowed at the start."""
    rows = typed_air(spark, data_dir).filter(F.col("time").isNotNull() & F.col("nitrogen_dioxide").isNotNull())
    hourly = rows.groupBy("latitude", "longitude", "time").agg(F.avg("nitrogen_dioxide").alias("no2"))
    return ts.rolling_mean_partial(hourly, ["latitude", "longitude"], "time", "no2", 7, "rolling_7")


NO2_ROLLING_7_SQL = f"""
SELECT latitude, longitude, time, no2, AVG(no2) OVER (PARTITION BY latitude, longitude ORDER BY time ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7
FROM (SELECT latitude, longitude, time, AVG(nitrogen_dioxide) AS no2 FROM ({TYPED_AIR_SQL})
      WHERE time IS NOT NULL AND nitrogen_dioxide IS NOT NULL GROUP BY 1, 2, 3)
"""
