"""Daily series and their alignment.

Facts are reduced to one row per (series keys, day) first; everything after that works on the
reduced series, which is small (one row per key and day) even when the facts are huge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def period_totals(df: DataFrame, period: Column, value: str, by: Sequence[str] = (), name: str = "total") -> DataFrame:
    """Sum of ``value`` per period (and keys), NULL counted as 0, so an all-missing period gives 0;
    ``readings`` counts every row. Rows with a NULL period are dropped."""
    keyed = df.withColumn("_period", period).filter(F.col("_period").isNotNull())
    return keyed.groupBy(*by, "_period").agg(
        F.sum(F.coalesce(F.col(value), F.lit(0.0))).alias(name), F.count(F.lit(1)).alias("readings")
    )


def resample_daily(df: DataFrame, ts: str, value: str, by: Sequence[str] = (), dense: bool = False, name: str | None = None) -> DataFrame:
    """Daily mean of ``value`` over non-NULL values. With ``dense`` every calendar day between a
    series' first and last day is present, days without a value holding NULL."""
    name = name or value
    rows = df.filter(F.col(ts).isNotNull())
    daily = rows.groupBy(*by, F.to_date(ts).alias("day")).agg(F.avg(value).alias(name))
    if not dense:
        return daily
    bounds = daily.groupBy(*by).agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    calendar = bounds.select(*by, F.explode(F.sequence("_lo", "_hi")).alias("day"))
    return calendar.join(daily, [*by, "day"], "left")


def align_daily(left: DataFrame, right: DataFrame, on: Sequence[str] = ("day",)) -> DataFrame:
    """Inner match of two daily series on the calendar date (and keys)."""
    return left.join(right, list(on), "inner")


def standardize(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), prefix: str = "z_") -> DataFrame:
    """Population z-scores per column; a constant column gives 0.

    The moments are a grouped aggregate joined back on ``by``; with no keys it is a single row,
    which Spark broadcasts, so no unpartitioned window is needed.
    """
    moments = df.groupBy(*by).agg(
        *[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols]
    )
    joined = df.join(moments, list(by), "inner") if by else df.crossJoin(F.broadcast(moments))
    for c in cols:
        sd = F.col(f"_s_{c}")
        joined = joined.withColumn(f"{prefix}{c}", F.when(sd == 0, F.lit(0.0)).otherwise((F.col(c) - F.col(f"_m_{c}")) / sd))
    return joined.drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def clip_to_overlap(a: DataFrame, a_ts: str, b: DataFrame, b_ts: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Bounds of the span both inputs cover and both inputs restricted to it.

    Returns ``(bounds, a_clipped, b_clipped)``. ``bounds`` is one row (start, end): the later of
    the two minima and the earlier of the two maxima; it is NULL when either input is empty, and
    comparisons with NULL keep nothing. The one-row bounds table is broadcast.
    """
    ba = a.agg(F.min(a_ts).alias("_a_lo"), F.max(a_ts).alias("_a_hi"))
    bb = b.agg(F.min(b_ts).alias("_b_lo"), F.max(b_ts).alias("_b_hi"))
    bounds = ba.crossJoin(bb).select(
        F.when(F.col("_a_lo").isNotNull() & F.col("_b_lo").isNotNull(), F.greatest("_a_lo", "_b_lo")).alias("start"),
        F.when(F.col("_a_hi").isNotNull() & F.col("_b_hi").isNotNull(), F.least("_a_hi", "_b_hi")).alias("end"),
    )
    bounds = bounds.filter(F.col("start") <= F.col("end"))
    return bounds, a.crossJoin(F.broadcast(bounds)), b.crossJoin(F.broadcast(bounds))
