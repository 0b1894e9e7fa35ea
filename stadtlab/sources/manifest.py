"""Download manifests: what to fetch, from the configured sources, locations and catalogs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A catalog stamp: ISO date and time to the second, with an optional fraction.
CATALOG_STAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def source_manifest(sources: DataFrame) -> DataFrame:
    """One row per yearly file of each source (``{year}`` filled in); a source without both year
    bounds gives one row with NULL year and its templates unchanged."""
    bounded = F.col("first_year").isNotNull() & F.col("last_year").isNotNull()
    years = F.when(
        bounded,
        F.when(F.col("first_year") <= F.col("last_year"), F.sequence("first_year", "last_year")).otherwise(F.array().cast("array<int>")),
    ).otherwise(F.array(F.lit(None).cast("int")))
    rows = sources.select("source", "url_template", "target_template", F.explode(years).alias("year"))
    y = F.col("year").cast("string")

    def fill(template: str) -> Column:
        return F.when(F.col("year").isNull(), F.col(template)).otherwise(F.replace(F.col(template), F.lit("{year}"), y))

    return rows.select("source", F.col("year").cast("int"), fill("url_template").alias("url"), fill("target_template").alias("target"))


def month_windows(locations: DataFrame, template: str, as_of: dt.date) -> DataFrame:
    """One request per location and calendar month touching [first_day, coalesce(last_day, as_of)],
    clipped to the range, with the URL (column ``template`` filled in) and the target
    '<location_id>/<YYYY-MM>.json'."""
    end = F.coalesce(F.col("last_day"), F.lit(as_of))
    ranged = locations.withColumn("_start", F.col("first_day")).withColumn("_end", end)
    months = F.when(
        F.col("_start") <= F.col("_end"),
        F.sequence(F.trunc("_start", "month"), F.trunc("_end", "month"), F.expr("INTERVAL 1 MONTH")),
    ).otherwise(F.array().cast("array<date>"))
    rows = ranged.select("location_id", "latitude", "longitude", "_start", "_end", F.col(template).alias("_template"), F.explode(months).alias("_m"))
    rows = rows.withColumn("window_start", F.greatest("_m", "_start")).withColumn("window_end", F.least(F.last_day("_m"), F.col("_end")))
    month = F.date_format("_m", "yyyy-MM")
    url = F.col("_template")
    for key, value in (
        ("{lat}", F.format_string("%.2f", F.col("latitude"))),
        ("{lon}", F.format_string("%.2f", F.col("longitude"))),
        ("{start}", F.date_format("window_start", "yyyy-MM-dd")),
        ("{end}", F.date_format("window_end", "yyyy-MM-dd")),
    ):
        url = F.replace(url, F.lit(key), value)
    return rows.select(
        "location_id",
        month.alias("month"),
        "window_start",
        "window_end",
        F.concat(F.col("location_id"), F.lit("/"), month, F.lit(".json")).alias("target"),
        url.alias("url"),
    )


def catalog_resources(packages: DataFrame) -> DataFrame:
    """One row per resource of every catalog package, repeated elements kept."""
    return packages.select("package_id", "package_name", F.inline("result.resources")).select(
        "package_id", "package_name", F.col("id").alias("resource_id"), "name", "url", "last_modified", "format"
    )


def usable_resources(resources: DataFrame, resource_id: str | None = None) -> DataFrame:
    """Resources with a non-empty name and URL, or only the one with ``resource_id``."""
    ok = F.col("url").isNotNull() & (F.col("url") != "") & F.col("name").isNotNull() & (F.col("name") != "")
    if resource_id is not None:
        ok = ok & (F.col("resource_id") == F.lit(resource_id))
    return resources.filter(ok)


def changed_resources(resources: DataFrame, as_of: dt.date) -> DataFrame:
    """'changed' when last_modified parses and falls in as_of's month, 'unchanged' for another
    month, 'error' when it is missing or does not parse."""
    stamp = F.col("last_modified")
    parsed = F.when(stamp.rlike(CATALOG_STAMP_PATTERN), stamp.try_cast("timestamp_ntz"))
    month = F.trunc(F.to_date(parsed), "month")
    status = (
        F.when(parsed.isNull(), F.lit("error"))
        .when(month == F.lit(as_of.replace(day=1)), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return resources.select("package_id", "resource_id", "name", "url", "last_modified", status.alias("status"))
