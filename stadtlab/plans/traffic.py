"""Traffic-count jobs: stamp checks, completeness, merged deliveries, outages, profiles, rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stadtlab.operators import traffic as ops
from stadtlab.operators.site_forecast import forecast_sites
from stadtlab.plans.common import parsed_traffic
from stadtlab.plans.sqlparts import PARSED_TRAFFIC_SQL
from stadtlab.sources.sinks import output_path, read_written, upsert_latest
from stadtlab.sources.tables import read_table


def traffic_timestamp_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: how many hour stamps fail to parse."""
    return ops.timestamp_check(read_table(spark, data_dir, "traffic_counts"))


TRAFFIC_TIMESTAMP_CHECK_SQL = f"""
SELECT t.source_file, COUNT(*) AS rows, COUNT(*) - COUNT(p.ts) AS failed, COUNT(*) - COUNT(p.ts) > 0 AS any_failed
FROM (SELECT source_file, row_number() OVER () AS rid FROM traffic_counts) t
LEFT JOIN (SELECT row_number() OVER () AS rid, CASE WHEN regexp_full_match(MessungDatZeit,
  '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(MessungDatZeit AS TIMESTAMP) END AS ts
  FROM traffic_counts) p ON t.rid = p.rid
GROUP BY t.source_file
"""


def traffic_site_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and year: measured, estimated, missing and corrected hours, and exact repeats."""
    return ops.site_completeness(parsed_traffic(spark, data_dir))


TRAFFIC_SITE_COMPLETENESS_SQL = f"""
WITH p AS ({PARSED_TRAFFIC_SQL}),
d AS (SELECT MSID, CAST(year(ts) AS INTEGER) AS year, COUNT(*) AS c FROM p
      GROUP BY feed, source_file, MSID, ZSID, ZSName, Richtung, MessungDatZeit, LieferDat, AnzFahrzeuge, AnzFahrzeugeStatus, ts)
SELECT a.MSID, a.year, a.readings, a.hours, a.measured, a.imputed, a.corrected, a.missing, a.readings - d2.distinct_rows AS duplicate_rows
FROM (SELECT MSID, CAST(year(ts) AS INTEGER) AS year, COUNT(*) AS readings, COUNT(DISTINCT ts) AS hours,
             COUNT(*) FILTER (WHERE AnzFahrzeugeStatus = 'Gemessen') AS measured,
             COUNT(*) FILTER (WHERE AnzFahrzeugeStatus = 'Imputiert') AS imputed,
             COUNT(*) FILTER (WHERE AnzFahrzeugeStatus = 'Korrigiert') AS corrected,
             COUNT(*) FILTER (WHERE AnzFahrzeuge IS NULL) AS missing
      FROM p GROUP BY 1, 2) a
JOIN (SELECT MSID, year, COUNT(*) AS distinct_rows FROM d GROUP BY 1, 2) d2 ON a.MSID = d2.MSID AND a.year = d2.year
"""


def traffic_latest_readings(spark: SparkSession, data_dir: str, table_path: str | None = None, delivery: str | None = None) -> DataFrame:
    """One reading per site and hour, the most recently delivered, upserted into a curated table
    partitioned by month (coarse enough for few, large files); returns the table after the upsert.

    ``versions`` adds up the rows of all deliveries. The table keeps the count of each by its name,
    ``data_dir`` unless given, so loading one again, grown or not, counts its rows once.
    """
    counted = F.array(F.struct(F.lit(delivery or data_dir).alias("delivery"), F.col("versions").alias("rows")))
    latest = ops.latest_readings(parsed_traffic(spark, data_dir)).withColumn("month", F.trunc(F.to_date("hour"), "month"))
    latest = latest.withColumn("deliveries", counted).drop("versions")
    path = output_path(spark, table_path, "traffic_latest_readings")
    order = ["LieferDat", "AnzFahrzeuge", "AnzFahrzeugeStatus"]
    upsert_latest(spark, latest, path, ["MSID", "hour"], order, "month", {"deliveries": ops.merged_deliveries("deliveries")})
    versions = F.aggregate("deliveries", F.lit(0).cast("bigint"), lambda n, x: n + x["rows"])
    return read_written(latest, path).select("MSID", "hour", "ZSID", "feed", "LieferDat", "AnzFahrzeuge", "AnzFahrzeugeStatus", versions.alias("versions"))


TRAFFIC_LATEST_READINGS_SQL = f"""
SELECT MSID, hour, ZSID, feed, LieferDat, AnzFahrzeuge, AnzFahrzeugeStatus, versions FROM (
  SELECT MSID, ts AS hour, ZSID, feed, TRY_CAST(LieferDat AS DATE) AS LieferDat, AnzFahrzeuge, AnzFahrzeugeStatus,
         COUNT(*) OVER (PARTITION BY MSID, ts) AS versions,
         row_number() OVER (PARTITION BY MSID, ts ORDER BY TRY_CAST(LieferDat AS DATE) DESC NULLS LAST,
                            AnzFahrzeuge DESC NULLS LAST, AnzFahrzeugeStatus DESC NULLS LAST, ZSID DESC, feed DESC) AS rn
  FROM ({PARSED_TRAFFIC_SQL})
) WHERE rn = 1
"""


def traffic_outage_runs(spark: SparkSession, data_dir: str, min_hours: int = 1) -> DataFrame:
    """Each site's runs of consecutive hours whose readings are all missing."""
    return ops.outage_runs(parsed_traffic(spark, data_dir), min_hours)


TRAFFIC_OUTAGE_RUNS_SQL = f"""
WITH h AS (SELECT MSID, ts FROM ({PARSED_TRAFFIC_SQL}) GROUP BY MSID, ts HAVING COUNT(AnzFahrzeuge) = 0),
s AS (SELECT MSID, ts, CASE WHEN lag(ts) OVER (PARTITION BY MSID ORDER BY ts) = ts - INTERVAL 1 HOUR THEN 0 ELSE 1 END AS st FROM h),
r AS (SELECT MSID, ts, SUM(st) OVER (PARTITION BY MSID ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM s)
SELECT MSID, MIN(ts) AS run_start, MAX(ts) AS run_end, CAST(COUNT(*) AS INTEGER) AS hours FROM r GROUP BY MSID, run
"""


def traffic_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every site and day, the hour of day with the most vehicles."""
    return ops.peak_hour(parsed_traffic(spark, data_dir))


TRAFFIC_PEAK_HOUR_SQL = f"""
SELECT MSID, day, CAST(hour AS INTEGER) AS peak_hour, v AS peak_vehicles FROM (
  SELECT MSID, day, hour, v, row_number() OVER (PARTITION BY MSID, day ORDER BY v DESC, hour ASC) AS rn FROM (
    SELECT MSID, day, hour(ts) AS hour, SUM(AnzFahrzeuge) AS v FROM ({PARSED_TRAFFIC_SQL}) GROUP BY 1, 2, 3
  ) WHERE v IS NOT NULL
) WHERE rn = 1
"""


def traffic_weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean vehicles per station by ISO weekday and hour of day, over all years."""
    return ops.weekday_hour_profile(parsed_traffic(spark, data_dir))


TRAFFIC_WEEKDAY_HOUR_PROFILE_SQL = f"""
SELECT ZSID, CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, AVG(AnzFahrzeuge) AS mean_vehicles, COUNT(*) AS readings
FROM ({PARSED_TRAFFIC_SQL}) WHERE AnzFahrzeuge IS NOT NULL GROUP BY 1, 2, 3
"""


def station_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily vehicles, sites, readings and missing values per counting station."""
    return ops.station_daily_totals(parsed_traffic(spark, data_dir))


STATION_DAILY_TOTALS_SQL = f"""
SELECT ZSID, day, SUM(COALESCE(AnzFahrzeuge, 0)) AS vehicles, COUNT(DISTINCT MSID) AS sites, COUNT(*) AS readings,
       COUNT(*) FILTER (WHERE AnzFahrzeuge IS NULL) AS missing
FROM ({PARSED_TRAFFIC_SQL}) GROUP BY 1, 2
"""


def traffic_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly vehicles per station with the percentage change from the station's previous year."""
    yearly = ops.yearly_station_totals(parsed_traffic(spark, data_dir))
    return ops.yoy_change(yearly, ["ZSID"], "year", "vehicles").select("ZSID", F.col("year").cast("int"), "vehicles", "change_pct")


_YEARLY_STATION_SQL = f"""
SELECT ZSID, CAST(year(ts) AS INTEGER) AS year, SUM(COALESCE(AnzFahrzeuge, 0)) AS vehicles FROM ({PARSED_TRAFFIC_SQL}) GROUP BY 1, 2
"""

TRAFFIC_YEARLY_CHANGE_SQL = f"""
SELECT ZSID, year, vehicles,
       100 * (vehicles / NULLIF(lag(vehicles) OVER (PARTITION BY ZSID ORDER BY year), 0) - 1) AS change_pct
FROM ({_YEARLY_STATION_SQL})
"""


def top_stations_by_volume(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k counting stations with the most vehicles in each year."""
    return ops.top_by_volume(ops.yearly_station_totals(parsed_traffic(spark, data_dir)), k)


TOP_STATIONS_BY_VOLUME_SQL = f"""
SELECT year, rank, ZSID, vehicles FROM (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY vehicles DESC, ZSID ASC) AS INTEGER) AS rank, ZSID, vehicles
  FROM ({_YEARLY_STATION_SQL})
) WHERE rank <= 10
"""


def approx_active_sites_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of measuring sites reporting a value on each day."""
    return ops.active_sites_per_day(parsed_traffic(spark, data_dir))


def approx_station_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hourly vehicle counts per station."""
    return ops.station_count_quantiles(read_table(spark, data_dir, "traffic_counts"))


# Exact figures the approximate jobs are checked against.
EXACT_ACTIVE_SITES_SQL = f"""
SELECT day, COUNT(DISTINCT MSID) AS exact_sites FROM ({PARSED_TRAFFIC_SQL}) WHERE AnzFahrzeuge IS NOT NULL GROUP BY day
"""


def traffic_delivery_latency(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per feed and month of measurement: readings, mean and approximate median and 90th
    percentile of the days between the measured hour and its delivery date, deliveries later
    than 30 days, and corrections. Rows whose delivery date does not parse are left out."""
    rows = parsed_traffic(spark, data_dir).withColumn("_delivered", F.col("LieferDat").try_cast("date"))
    rows = rows.filter(F.col("_delivered").isNotNull()).withColumn("_delay", F.datediff("_delivered", "day"))
    q = F.percentile_approx("_delay", [0.5, 0.9], accuracy)
    out = rows.groupBy("feed", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("_delay").alias("mean_delay_days"),
        q.alias("_q"),
        F.count_if(F.col("_delay") > 30).alias("late_deliveries"),
        F.count_if(F.col("AnzFahrzeugeStatus") == "Korrigiert").alias("corrections"),
    )
    return out.select(
        "feed", "month", "readings", "mean_delay_days", F.col("_q")[0].alias("median_delay_days"),
        F.col("_q")[1].alias("p90_delay_days"), "late_deliveries", "corrections",
    )


# Exact figures of the delivery-latency job (its quantiles are checked by rank).
TRAFFIC_DELIVERY_LATENCY_EXACT_SQL = f"""
SELECT feed, CAST(date_trunc('month', day) AS DATE) AS month, COUNT(*) AS readings,
       AVG(datediff('day', day, TRY_CAST(LieferDat AS DATE))) AS mean_delay_days,
       COUNT(*) FILTER (WHERE datediff('day', day, TRY_CAST(LieferDat AS DATE)) > 30) AS late_deliveries,
       COUNT(*) FILTER (WHERE AnzFahrzeugeStatus = 'Korrigiert') AS corrections
FROM ({PARSED_TRAFFIC_SQL}) WHERE TRY_CAST(LieferDat AS DATE) IS NOT NULL GROUP BY 1, 2
"""


def traffic_gap_fill(spark: SparkSession, data_dir: str, reach: int = 4) -> DataFrame:
    """Each site's hourly series with missing readings estimated from the same hour of nearby weeks."""
    return ops.fill_gaps(parsed_traffic(spark, data_dir), reach)


TRAFFIC_GAP_FILL_SQL = f"""
WITH r AS (SELECT MSID, hour, AnzFahrzeuge AS v FROM ({TRAFFIC_LATEST_READINGS_SQL}) WHERE hour = date_trunc('hour', hour)),
g AS (SELECT MSID, CAST(day AS TIMESTAMP) + h * INTERVAL 1 HOUR AS hour
      FROM (SELECT DISTINCT MSID, CAST(hour AS DATE) AS day FROM r), (SELECT unnest(range(24)) AS h)),
e AS (SELECT g.MSID, g.hour, AVG(r.v) AS mean, COUNT(r.v) AS n
      FROM g, (SELECT unnest([-4, -3, -2, -1, 1, 2, 3, 4]) AS w) LEFT JOIN r ON r.MSID = g.MSID AND r.hour = g.hour + w * INTERVAL 7 DAY
      GROUP BY 1, 2)
SELECT e.MSID, e.hour, COALESCE(r.v, e.mean) AS vehicles,
       CASE WHEN r.v IS NOT NULL THEN 'reading' WHEN n > 0 THEN 'estimate' ELSE 'none' END AS source, CASE WHEN r.v IS NULL THEN n ELSE 0 END AS basis
FROM e LEFT JOIN r ON r.MSID = e.MSID AND r.hour = e.hour
"""


def traffic_published_revisions(spark: SparkSession, data_dir: str, closing: int = 31) -> DataFrame:
    """How late deliveries and corrections changed each site's monthly figures after publication."""
    return ops.published_revisions(parsed_traffic(spark, data_dir), closing)


TRAFFIC_PUBLISHED_REVISIONS_SQL = f"""
WITH r AS (SELECT MSID, ts, CAST(date_trunc('month', ts) AS DATE) AS month, TRY_CAST(LieferDat AS DATE) AS d, AnzFahrzeuge AS v
           FROM ({PARSED_TRAFFIC_SQL}) WHERE regexp_full_match(LieferDat, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(LieferDat AS DATE) IS NOT NULL),
c AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY MSID, ts ORDER BY d DESC, v DESC NULLS LAST) = 1),
p AS (SELECT * FROM r WHERE d <= last_day(month) + 31 QUALIFY row_number() OVER (PARTITION BY MSID, ts ORDER BY d DESC, v DESC NULLS LAST) = 1)
SELECT c.MSID, c.month, SUM(p.v) AS published_vehicles, SUM(c.v) AS current_vehicles, COUNT(*) FILTER (WHERE p.MSID IS NULL) AS late_hours,
       COUNT(*) FILTER (WHERE p.MSID IS NOT NULL AND p.v IS DISTINCT FROM c.v) AS changed_hours, 100 * (SUM(c.v) / NULLIF(SUM(p.v), 0) - 1) AS change_pct
FROM c LEFT JOIN p ON c.MSID = p.MSID AND c.ts = p.ts GROUP BY 1, 2
"""


def traffic_site_forecast(spark: SparkSession, data_dir: str, horizon: int = 28) -> DataFrame:
    """The next weeks of daily traffic at every site, with the model's error on held-out days."""
    return forecast_sites(parsed_traffic(spark, data_dir), horizon)
