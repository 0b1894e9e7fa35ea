"""Cleaning of the landed feeds into typed tables.

Every step is a projection of built-in expressions, so a cleaning pass is a single narrow stage
that fuses with whatever reads it; nothing here shuffles.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stadtlab.functions import (
    bounded,
    clean_units,
    decimal_number,
    empty_to_null,
    parse_hour_stamp,
    parse_minute_stamp,
    strip_quotes,
    wall_clock,
)

# The 13 hourly air-quality measures, in the order of the landed documents and CSV files.
AIR_MEASURES = (
    "pm10",
    "pm2_5",
    "carbon_monoxide",
    "carbon_dioxide",
    "nitrogen_dioxide",
    "sulphur_dioxide",
    "ozone",
    "aerosol_optical_depth",
    "dust",
    "uv_index",
    "uv_index_clear_sky",
    "ammonia",
    "methane",
)
# Per-response scalars repeated on every hourly row, with their types.
AIR_META = (
    ("latitude", "double"),
    ("longitude", "double"),
    ("generationtime_ms", "double"),
    ("utc_offset_seconds", "int"),
    ("timezone", "string"),
    ("timezone_abbreviation", "string"),
    ("elevation", "double"),
)

WEATHER_COLUMNS = ("source_file", "year", "Datum", "Standort", "Parameter", "Intervall", "Einheit", "Wert", "Status")
# Weather files carry their year as a _YYYY.csv suffix; the rolling file has none.
WEATHER_FILE_YEAR_PATTERN = r"_([0-9]{4})\.csv$"
WEATHER_MIN_YEAR = 2020


# ----------------------------------------------------------------------------------- shaping
def conform_columns(df: DataFrame, drop: Sequence[str] = (), rename: dict[str, str] | None = None, order: Sequence[str] | None = None) -> DataFrame:
    """Strip double quotes from column names, drop columns if present, rename, then reorder."""
    out = df.toDF(*[c.strip('"') for c in df.columns])
    out = out.drop(*[c for c in drop if c in out.columns])
    if rename:
        out = out.withColumnsRenamed({k: v for k, v in rename.items() if k in out.columns})
    return out.select(*order) if order else out


def union_tagged(frames: dict, tag: str | None = None) -> DataFrame:
    """Union by column name, absent columns as NULL; with ``tag`` each input's key is added as a
    literal column (for example the year of a yearly table)."""
    parts = [df.withColumn(tag, F.lit(key)) if tag else df for key, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every listed column is present."""
    return df.dropna(subset=list(cols))


def filter_members(df: DataFrame, criteria: dict[str, Sequence]) -> DataFrame:
    """Rows whose columns take one of the listed values, all criteria combined with AND."""
    for col, values in criteria.items():
        df = df.filter(F.col(col).isin(*values))
    return df


# --------------------------------------------------------------------------------------- weather
def weather_file_year(source_file: Column | str) -> Column:
    """Year of a weather file name ending in _YYYY.csv, else NULL."""
    col = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.when(col.rlike(WEATHER_FILE_YEAR_PATTERN), F.regexp_extract(col, WEATHER_FILE_YEAR_PATTERN, 1).cast("int"))


def strip_all_quotes(df: DataFrame) -> DataFrame:
    """Remove leading and trailing double quotes from every text cell."""
    return df.select(
        *[strip_quotes(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name) for f in df.schema]
    )


def select_weather_files(df: DataFrame, min_year: int = WEATHER_MIN_YEAR) -> DataFrame:
    """Quote-stripped rows of the yearly files from ``min_year`` on, with their file ``year``."""
    stripped = strip_all_quotes(df)
    return stripped.withColumn("year", weather_file_year("source_file")).filter(F.col("year") >= F.lit(min_year))


def clean_weather(df: DataFrame, min_year: int = WEATHER_MIN_YEAR) -> DataFrame:
    """The long weather table: chosen files, stripped quotes, wall-clock time, clean units, bounded values."""
    chosen = select_weather_files(df, min_year)
    return chosen.select(
        "source_file",
        "year",
        wall_clock("Datum").alias("Datum"),
        "Standort",
        "Parameter",
        "Intervall",
        clean_units("Einheit").alias("Einheit"),
        bounded(decimal_number("Wert")).alias("Wert"),
        "Status",
    )


def weather_time_prefilter(start: dt.date, end: dt.date, col: str = "Datum") -> Column:
    """A filter on the raw time text keeping every row whose cleaned time can fall in [start, end).

    It is a superset, so the exact filter on the parsed time still follows, but it is made of plain
    comparisons that the Parquet scan can use to skip row groups. A text that parses to a time
    starts with the four digits of its year, or with a quote, space, sign or leading zero; so the
    range covers whole years and all texts that do not start with a digit from 1 to 9.
    """
    c = F.col(col)
    last = end - dt.timedelta(days=1)
    return (c < F.lit("1")) | (c >= F.lit(":")) | ((c >= F.lit(str(start.year))) & (c < F.lit(str(last.year + 1))))


def weather_value_reason(wert: Column | str, lo: float = -1e6, hi: float = 1e6) -> Column:
    """Why cleaning turns a value into NULL: 'empty', 'not_numeric' or 'out_of_range'; NULL when it
    survives, and for a cell that is NULL already (cleaning does not change it)."""
    col = F.col(wert) if isinstance(wert, str) else wert
    num = decimal_number(col)
    reason = (
        F.when(col == "", F.lit("empty"))
        .when(num.isNull() | F.isnan(num) | (F.abs(num) == F.lit(float("inf"))), F.lit("not_numeric"))
        .when(~num.between(F.lit(lo), F.lit(hi)), F.lit("out_of_range"))
    )
    return F.when(col.isNotNull(), reason)


# ----------------------------------------------------------------------------------- air quality
def type_air_rows(df: DataFrame) -> DataFrame:
    """Typed hourly air rows from the all-text CSV rows: empty or non-numeric text gives NULL, rows are kept."""
    measures = [decimal_number(empty_to_null(m)).alias(m) for m in AIR_MEASURES]
    meta = []
    for name, kind in AIR_META:
        if kind == "double":
            meta.append(decimal_number(empty_to_null(name)).alias(name))
        elif kind == "int":
            v = decimal_number(empty_to_null(name))
            meta.append(F.when(v == F.floor(v), v.try_cast("int")).alias(name))
        else:
            meta.append(empty_to_null(name).alias(name))
    time = parse_minute_stamp("time")
    return df.select(time.alias("time"), *measures, *meta, "source_file").withColumn("year", F.year("time"))


def air_location(df: DataFrame) -> list[Column]:
    """A location of the typed air rows is its coordinate pair."""
    return [F.col("latitude"), F.col("longitude")]


# --------------------------------------------------------------------------------------- traffic
def with_hour_stamp(df: DataFrame, name: str) -> DataFrame:
    """Traffic rows with their parsed hour stamp as ``name``, NULL where it does not parse.

    It is added behind a generator, so that filters and later columns use it instead of parsing again.
    """
    return df.select("*", F.inline(F.array(F.struct(parse_hour_stamp("MessungDatZeit").alias(name)))))


def parse_traffic(df: DataFrame) -> DataFrame:
    """Traffic rows with a parsable hour stamp, plus ``ts`` (wall-clock hour) and ``day``."""
    return with_hour_stamp(df, "ts").filter(F.col("ts").isNotNull()).withColumn("day", F.to_date("ts"))
