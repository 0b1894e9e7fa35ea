"""Weather jobs: the cleaning load, file selection, value quarantine, preview, wide table, medians
and the monthly delta export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stadtlab.operators.cleaning import (
    WEATHER_COLUMNS,
    WEATHER_MIN_YEAR,
    select_weather_files,
    weather_file_year,
    weather_value_reason,
)
from stadtlab.plans.common import as_date, cleaned_weather, month_bounds, within
from stadtlab.plans.sqlparts import CLEAN_WEATHER_SQL
from stadtlab.sources.sinks import append_warehouse, output_path, read_written, write_partitioned
from stadtlab.sources.tables import read_table

WIDE_PARAMETERS = ("T", "Hr", "WVv", "RainDur", "p")


def weather_ingest(
    spark: SparkSession,
    data_dir: str,
    min_year: int = WEATHER_MIN_YEAR,
    output: str | None = None,
    warehouse_url: str | None = None,
    warehouse_table: str = "weather_clean",
    warehouse_properties: dict | None = None,
) -> DataFrame:
    """Clean the yearly weather rows, write them partitioned by year, append them to the warehouse
    table, and return the written table.

    The warehouse is the database at ``warehouse_url``, or Spark's own where none is given.
    """
    clean = cleaned_weather(spark, data_dir, min_year)
    path = output_path(spark, output, "weather_clean")
    write_partitioned(clean, path, ["year"])
    written = read_written(clean, path).select(*WEATHER_COLUMNS)
    append_warehouse(written, warehouse_table, warehouse_url, warehouse_properties)
    return written


WEATHER_INGEST_SQL = CLEAN_WEATHER_SQL


def weather_file_years(spark: SparkSession, data_dir: str, min_year: int = WEATHER_MIN_YEAR) -> DataFrame:
    """Each weather file's year from its name, and whether the load takes it."""
    files = read_table(spark, data_dir, "weather_readings").groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    year = weather_file_year("source_file")
    return files.select("source_file", year.alias("year"), (year.isNotNull() & (year >= min_year)).alias("loaded"), "rows")


WEATHER_FILE_YEARS_SQL = r"""
SELECT source_file, y AS year, y IS NOT NULL AND y >= 2020 AS loaded, rows FROM (
  SELECT source_file, CASE WHEN regexp_matches(source_file, '_[0-9]{4}\.csv$')
                           THEN CAST(regexp_extract(source_file, '_([0-9]{4})\.csv$', 1) AS INTEGER) END AS y, COUNT(*) AS rows
  FROM weather_readings GROUP BY source_file)
"""


def weather_value_rejects(spark: SparkSession, data_dir: str, min_year: int = WEATHER_MIN_YEAR, quarantine: str | None = None) -> DataFrame:
    """Values that cleaning turns into NULL, written to a quarantine output with their reason and
    counted per file, station, parameter and reason."""
    chosen = select_weather_files(read_table(spark, data_dir, "weather_readings"), min_year)
    rejected = chosen.withColumn("reason", weather_value_reason("Wert")).filter(F.col("reason").isNotNull())
    path = output_path(spark, quarantine, "weather_rejects")
    write_partitioned(rejected, path, ["year"])
    stored = read_written(rejected, path)
    return stored.groupBy("source_file", "Standort", "Parameter", "reason").agg(F.count(F.lit(1)).alias("rows"))


WEATHER_VALUE_REJECTS_SQL = r"""
SELECT source_file, Standort, Parameter, reason, COUNT(*) AS rows FROM (
  SELECT trim(source_file, '"') AS source_file, trim(Standort, '"') AS Standort, trim(Parameter, '"') AS Parameter,
         CASE WHEN w IS NULL THEN NULL WHEN w = '' THEN 'empty'
              WHEN NOT regexp_full_match(w, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR NOT isfinite(TRY_CAST(w AS DOUBLE)) THEN 'not_numeric'
              WHEN NOT (TRY_CAST(w AS DOUBLE) BETWEEN -1e6 AND 1e6) THEN 'out_of_range' END AS reason
  FROM (SELECT *, trim(Wert, '"') AS w FROM weather_readings)
  WHERE regexp_matches(trim(source_file, '"'), '_[0-9]{4}\.csv$')
    AND CAST(regexp_extract(trim(source_file, '"'), '_([0-9]{4})\.csv$', 1) AS INTEGER) >= 2020
) WHERE reason IS NOT NULL GROUP BY 1, 2, 3, 4
"""


def weather_load_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` cleaned rows in a fixed order, NULLs first: a deterministic preview.
    ``orderBy().limit()`` runs as a per-partition top-n merged once, never a full sort."""
    order = ["Datum", "Standort", "Parameter", "Wert", "Einheit", "Status", "source_file"]
    return cleaned_weather(spark, data_dir).orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


WEATHER_LOAD_PREVIEW_SQL = f"""
SELECT * FROM ({CLEAN_WEATHER_SQL})
ORDER BY Datum NULLS FIRST, Standort NULLS FIRST, Parameter NULLS FIRST, Wert NULLS FIRST, Einheit NULLS FIRST,
         Status NULLS FIRST, source_file NULLS FIRST LIMIT 10
"""


def weather_station_hourly_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station and hour with one column per main parameter."""
    w = cleaned_weather(spark, data_dir).filter(F.col("Datum").isNotNull())
    return w.groupBy("Standort", "Datum").agg(*[F.avg(F.when(F.col("Parameter") == p, F.col("Wert"))).alias(p) for p in WIDE_PARAMETERS])


WEATHER_STATION_HOURLY_WIDE_SQL = f"""
SELECT Standort, Datum, {", ".join(f"AVG(CASE WHEN Parameter = '{p}' THEN Wert END) AS {p}" for p in WIDE_PARAMETERS)}
FROM ({CLEAN_WEATHER_SQL}) WHERE Datum IS NOT NULL GROUP BY 1, 2
"""


def approx_weather_medians(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median of every parameter per station and year (rank error at most 1/accuracy)."""
    w = cleaned_weather(spark, data_dir).filter(F.col("Wert").isNotNull() & F.col("Datum").isNotNull())
    return w.groupBy("Standort", "Parameter", F.year("Datum").alias("year")).agg(
        F.count(F.lit(1)).alias("readings"), F.percentile_approx("Wert", 0.5, accuracy).alias("median")
    )


def weather_month_delta_export(spark: SparkSession, data_dir: str, as_of=None, output: str | None = None) -> DataFrame:
    """The cleaned rows of as_of's month, exported as JSON into that month's folder (replacing an
    earlier export of the month, leaving other months); nothing is written for an empty month."""
    start, end = month_bounds(as_date(as_of))
    rows = cleaned_weather(spark, data_dir, start=start, end=end).filter(within("Datum", start, end))
    export_month_delta(spark, rows, start, output_path(spark, output, "weather_month_delta"))
    return rows


def export_month_delta(spark: SparkSession, rows: DataFrame, month: dt.date, path: str) -> bool:
    """Write ``rows`` as JSON into ``path/month=YYYY-MM``; returns whether anything was written."""
    if rows.isEmpty():
        return False
    tagged = rows.withColumn("month", F.lit(month.strftime("%Y-%m")))
    tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").json(path)
    return True


WEATHER_MONTH_DELTA_EXPORT_SQL = f"""
SELECT * FROM ({CLEAN_WEATHER_SQL}) WHERE Datum >= TIMESTAMP '2024-12-01 00:00:00' AND Datum < TIMESTAMP '2025-01-01 00:00:00'
"""
