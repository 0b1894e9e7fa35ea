"""Traffic-count operators.

Station ``Z0001`` alone can hold a large share of all rows, so every grouping here either has a
key finer than the station (site, hour, day) or is an algebraic aggregate that Spark combines
map-side before the shuffle; windows run only on pre-reduced series (one row per site and hour or
day), whose length is bounded by the calendar, not by the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stadtlab.functions import parse_hour_stamp
from stadtlab.operators.quality import row_fingerprint


def timestamp_check(raw: DataFrame) -> DataFrame:
    """Per file: rows, rows whose hour stamp does not parse, and whether any failed."""
    failed = parse_hour_stamp("MessungDatZeit").isNull()
    out = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"), F.count_if(failed).alias("failed"))
    return out.withColumn("any_failed", F.col("failed") > 0)


def site_completeness(parsed: DataFrame) -> DataFrame:
    """Per site and year: readings, distinct hours, status counts, missing values and exact repeats.

    Repeats are found by fingerprints of whole rows, so texts such as station names are not
    shuffled. Every level (distinct rows, site and hour, site and year) combines before its shuffle.
    """
    cols = [c for c in parsed.columns if c not in ("ts", "day")]
    slim = parsed.select("MSID", "ts", "AnzFahrzeugeStatus", F.col("AnzFahrzeuge").isNull().alias("_empty"), row_fingerprint(cols).alias("_row"))
    distinct = slim.groupBy(*slim.columns).agg(F.count(F.lit(1)).alias("_n"))
    status = F.col("AnzFahrzeugeStatus")

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("_n")).otherwise(F.lit(0)))

    hourly = distinct.groupBy("MSID", F.year("ts").alias("year"), "ts").agg(
        F.sum("_n").alias("readings"),
        F.count(F.lit(1)).alias("distinct_rows"),
        weighted(status == "Gemessen").alias("measured"),
        weighted(status == "Imputiert").alias("imputed"),
        weighted(status == "Korrigiert").alias("corrected"),
        weighted(F.col("_empty")).alias("missing"),
    )
    out = hourly.groupBy("MSID", "year").agg(
        F.sum("readings").alias("readings"),
        F.count(F.lit(1)).alias("hours"),
        *[F.sum(c).alias(c) for c in ("measured", "imputed", "corrected", "missing")],
        (F.sum("readings") - F.sum("distinct_rows")).alias("duplicate_rows"),
    )
    return out.select(
        "MSID", "year", *[F.col(c).cast("bigint") for c in ("readings", "hours", "measured", "imputed", "corrected", "missing", "duplicate_rows")]
    )


def latest_readings(parsed: DataFrame) -> DataFrame:
    """One reading per site and hour: latest delivery date, then largest count (NULL lowest), then
    greatest status text; ``versions`` counts all rows of the site and hour. One aggregation,
    combined map-side, yields both the kept row and the count."""
    kept = F.struct(
        F.col("LieferDat").try_cast("date").alias("LieferDat"),
        F.col("AnzFahrzeuge"),
        F.col("AnzFahrzeugeStatus"),
        F.col("ZSID"),
        F.col("feed"),
    )
    best = parsed.groupBy("MSID", F.col("ts").alias("hour")).agg(F.max(kept).alias("_k"), F.count(F.lit(1)).alias("versions"))
    return best.select(
        "MSID", "hour", "_k.ZSID", "_k.feed", "_k.LieferDat", "_k.AnzFahrzeuge", "_k.AnzFahrzeugeStatus", "versions"
    )


def merged_deliveries(counts: str) -> Column:
    """Aggregate: lists of (delivery, rows) as one list, with the largest count of each delivery."""
    known = F.array_distinct(F.flatten(F.collect_list(counts)))
    return F.filter(known, lambda x: ~F.exists(known, lambda y: (y["delivery"] == x["delivery"]) & (y["rows"] > x["rows"])))


def outage_runs(parsed: DataFrame, min_hours: int = 1) -> DataFrame:
    """Maximal runs of consecutive hours in which a site has rows but no value (gaps and islands).

    The hours are first reduced to one row per site and hour; an hour belongs to the same run as
    the previous missing hour when it is exactly one hour later, detected with ``lag``.
    """
    hours = parsed.groupBy("MSID", "ts").agg(F.count("AnzFahrzeuge").alias("_values"))
    missing = hours.filter(F.col("_values") == 0).select("MSID", "ts")
    w = Window.partitionBy("MSID").orderBy("ts")
    prev = F.lag("ts").over(w)
    starts = missing.withColumn("_start", F.when(prev.isNull() | (prev != F.col("ts") - F.expr("INTERVAL 1 HOUR")), F.lit(1)).otherwise(F.lit(0)))
    runs = starts.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    out = runs.groupBy("MSID", "_run").agg(F.min("ts").alias("run_start"), F.max("ts").alias("run_end"), F.count(F.lit(1)).cast("int").alias("hours"))
    return out.filter(F.col("hours") >= F.lit(min_hours)).select("MSID", "run_start", "run_end", "hours")


def peak_hour(parsed: DataFrame) -> DataFrame:
    """Per site and day, the hour of day with the most vehicles (earliest on ties)."""
    per_hour = (
        parsed.groupBy("MSID", "day", F.hour("ts").alias("hour"))
        .agg(F.sum("AnzFahrzeuge").alias("v"))
        .filter(F.col("v").isNotNull())
    )
    best = per_hour.groupBy("MSID", "day").agg(F.max(F.struct(F.col("v"), (-F.col("hour")).alias("neg_hour"))).alias("_b"))
    return best.select("MSID", "day", (-F.col("_b.neg_hour")).cast("int").alias("peak_hour"), F.col("_b.v").alias("peak_vehicles"))


def weekday_hour_profile(parsed: DataFrame) -> DataFrame:
    """Mean vehicles per station, ISO weekday (1 = Monday) and hour of day, over all years."""
    rows = parsed.filter(F.col("AnzFahrzeuge").isNotNull())
    iso_weekday = ((F.dayofweek("ts") + 5) % 7 + 1).alias("weekday")
    return rows.groupBy("ZSID", iso_weekday, F.hour("ts").alias("hour")).agg(
        F.avg("AnzFahrzeuge").alias("mean_vehicles"), F.count(F.lit(1)).alias("readings")
    ).select("ZSID", F.col("weekday").cast("int"), F.col("hour").cast("int"), "mean_vehicles", "readings")


def station_daily_totals(parsed: DataFrame) -> DataFrame:
    """Per station and day: vehicles (NULL as 0), distinct sites, readings and missing values."""
    return parsed.groupBy("ZSID", "day").agg(
        F.sum(F.coalesce(F.col("AnzFahrzeuge"), F.lit(0.0))).alias("vehicles"),
        F.count_distinct("MSID").alias("sites"),
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("AnzFahrzeuge").isNull()).alias("missing"),
    )


def yoy_change(df: DataFrame, by: Sequence[str], year: str, value: str, name: str = "change_pct") -> DataFrame:
    """Percentage change from the previous row of the series (years in between are skipped);
    NULL for the first row and after a zero."""
    w = Window.partitionBy(*by).orderBy(year)
    prev = F.lag(value).over(w)
    return df.withColumn(name, F.lit(100.0) * (F.try_divide(F.col(value), prev) - F.lit(1.0)))


def yearly_station_totals(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("ZSID", F.year("ts").alias("year")).agg(F.sum(F.coalesce(F.col("AnzFahrzeuge"), F.lit(0.0))).alias("vehicles"))


def top_by_volume(yearly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations with most vehicles per year (ties by station id); the ranking window runs
    over one row per station and year."""
    w = Window.partitionBy("year").orderBy(F.col("vehicles").desc(), F.col("ZSID").asc())
    ranked = yearly.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(F.col("year").cast("int"), F.col("rank").cast("int"), "ZSID", "vehicles")


def active_sites_per_day(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct sites reporting a value per day (relative SD ``rsd``)."""
    rows = parsed.filter(F.col("AnzFahrzeuge").isNotNull())
    return rows.groupBy("day").agg(F.approx_count_distinct("MSID", rsd).alias("active_sites"))


def station_count_quantiles(parsed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hourly counts per station.

    ``percentile_approx`` keeps a mergeable quantile summary per partition, so a station holding
    a large share of the rows is summarised map-side; the rank error is at most 1 / accuracy.
    """
    rows = parsed.filter(F.col("AnzFahrzeuge").isNotNull()) if "ts" in parsed.columns else parsed
    rows = rows.filter(F.col("AnzFahrzeuge").isNotNull())
    q = F.percentile_approx("AnzFahrzeuge", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("ZSID").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return out.select("ZSID", "readings", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99"))


def site_daily_series(parsed: DataFrame) -> DataFrame:
    """Per site and day: vehicles, NULL counted as 0; every row counts."""
    return parsed.groupBy("MSID", "day").agg(F.sum(F.coalesce(F.col("AnzFahrzeuge"), F.lit(0.0))).alias("vehicles"))


def on_the_hour(parsed: DataFrame) -> DataFrame:
    """Rows whose stamp is a full hour."""
    return parsed.where((F.minute("ts") == 0) & (F.second("ts") == 0))


def latest_counts(parsed: DataFrame) -> DataFrame:
    """Vehicles per site and stamp (MSID, ts, vehicles), of the row that :func:`latest_readings` keeps."""
    kept = F.max(F.struct(F.col("LieferDat").try_cast("date").alias("delivered"), F.col("AnzFahrzeuge").alias("vehicles")))
    return parsed.groupBy("MSID", "ts").agg(kept.alias("_k")).select("MSID", "ts", "_k.vehicles")


def fill_gaps(parsed: DataFrame, reach: int = 4) -> DataFrame:
    """All 24 hours of each day on which a site has a reading; missing ones are estimated.

    An estimate is the mean of the site's readings at the same hour and weekday, up to ``reach`` weeks
    away on either side. Rows are dealt out by site once, and days stay one row with 24 columns until
    the end. A window holds one weekday of a site, so its length is bounded by the calendar.
    """
    rows = on_the_hour(parsed).select("MSID", "ts", "LieferDat", "AnzFahrzeuge")
    latest = latest_counts(rows.repartition("MSID"))
    at = [F.max(F.when(F.hour("ts") == h, F.col("vehicles"))).alias(f"_{h}") for h in range(24)]
    days = latest.groupBy("MSID", F.to_date("ts").alias("day")).agg(*at)
    number = F.unix_date("day")
    days = days.withColumns({"_weekday": F.pmod(number, F.lit(7)), "_week": F.floor(number / 7)})

    # An hour that needs an estimate has no value itself, so the frame may include it.
    around = Window.partitionBy("MSID", "_weekday").orderBy("_week").rangeBetween(-reach, reach)
    means = {f"_mean{h}": F.avg(f"_{h}").over(around) for h in range(24)}
    counts = {f"_n{h}": F.count(f"_{h}").over(around) for h in range(24)}
    hours = [F.struct(F.lit(h).alias("_hour"), F.col(f"_{h}").alias("_own"), F.col(f"_mean{h}").alias("_mean"), F.col(f"_n{h}").alias("_n")) for h in range(24)]
    known = days.withColumns(means | counts).select("MSID", "day", F.inline(F.array(*hours)))
    own, estimated = F.col("_own").isNotNull(), F.col("_own").isNull() & (F.col("_n") > 0)
    return known.select(
        "MSID",
        (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("_hour"))).alias("hour"),
        F.coalesce("_own", "_mean").alias("vehicles"),
        F.when(own, "reading").when(estimated, "estimate").otherwise("none").alias("source"),
        F.when(estimated, F.col("_n")).otherwise(0).cast("bigint").alias("basis"),
    )


def published_revisions(parsed: DataFrame, closing: int = 31) -> DataFrame:
    """Per site and month: vehicles as published ``closing`` days after the month's end, and as known now.

    Both views of an hour come from one aggregation, combined before its shuffle. Rows without a real
    delivery date are left out.
    """
    delivered = F.when(F.col("LieferDat").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("LieferDat").try_cast("date"))
    rows = parsed.select("MSID", "ts", F.trunc("day", "month").alias("month"), delivered.alias("delivered"), F.col("AnzFahrzeuge").alias("vehicles"))
    rows = rows.where(F.col("delivered").isNotNull())
    row = F.struct("delivered", "vehicles")
    in_time = F.col("delivered") <= F.date_add(F.last_day("month"), closing)
    hours = rows.groupBy("MSID", "month", "ts").agg(F.max(F.when(in_time, row)).alias("first"), F.max(row).alias("now"))
    late = F.col("first").isNull()
    sums = hours.groupBy("MSID", "month").agg(
        F.sum("first.vehicles").alias("published_vehicles"),
        F.sum("now.vehicles").alias("current_vehicles"),
        F.count_if(late).alias("late_hours"),
        F.count_if(~late & ~F.col("first.vehicles").eqNullSafe(F.col("now.vehicles"))).alias("changed_hours"),
    )
    return sums.withColumn("change_pct", 100 * (F.try_divide("current_vehicles", "published_vehicles") - 1))
