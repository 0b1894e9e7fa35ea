"""Shared inputs and parameters of the jobs: the cleaned feeds and the report date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stadtlab.functions.timecols import ntz, season, within
from stadtlab.operators.cleaning import WEATHER_MIN_YEAR, clean_weather, parse_traffic, type_air_rows, weather_time_prefilter
from stadtlab.sources.tables import read_table

# Dashboards report "as of" a date. Unless told otherwise they report as of the last day of the
# analysed period, 2020 to 2024, so that reruns are reproducible; pass as_of=date.today() to follow
# the clock.
REPORT_DATE = dt.date(2024, 12, 31)
# The three weather stations shown on the dashboards.
DASHBOARD_STATIONS = ("Zch_Lindenplatz", "Zch_Ufergasse", "Zch_Kirchbuehl")
SUMMER_MONTHS = (6, 7, 8)
WINTER_MONTHS = (12, 1, 2)


def as_date(value: dt.date | str | None, default: dt.date = REPORT_DATE) -> dt.date:
    if value is None:
        return default
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_bounds(day: dt.date) -> tuple[dt.date, dt.date]:
    start = day.replace(day=1)
    nxt = (start + dt.timedelta(days=32)).replace(day=1)
    return start, nxt


def cleaned_weather(
    spark: SparkSession, data_dir: str, min_year: int = WEATHER_MIN_YEAR, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Cleaned weather rows. With ``start``/``end`` the raw rows are first narrowed to a superset of
    that time range by a filter on the raw text that the Parquet scan can use (the caller still
    applies the exact range to the cleaned time)."""
    raw = read_table(spark, data_dir, "weather_readings")
    if start is not None and end is not None:
        raw = raw.filter(weather_time_prefilter(start, end))
    return clean_weather(raw, min_year)


def typed_air(spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Typed hourly air rows; with ``start``/``end`` only rows with ``start <= time < end``.

    A parsable stamp is fixed-width ISO text, so the range is first applied to the raw text: an
    exact pre-filter that Parquet can use to skip row groups, and that spares parsing the rows
    outside the range.
    """
    raw = read_table(spark, data_dir, "aq_hourly_raw")
    if start is not None:
        raw = raw.filter(F.col("time") >= F.lit(start.isoformat()))
    if end is not None:
        raw = raw.filter(F.col("time") < F.lit(end.isoformat()))
    return type_air_rows(raw)


def parsed_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_traffic(read_table(spark, data_dir, "traffic_counts"))


__all__ = [
    "DASHBOARD_STATIONS",
    "REPORT_DATE",
    "as_date",
    "cleaned_weather",
    "month_bounds",
    "ntz",
    "parsed_traffic",
    "season",
    "typed_air",
    "within",
]
