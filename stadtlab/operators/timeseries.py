"""Time-series statistics on many series at once.

A series is ``(by..., t, y)``; positions count rows, not calendar steps, so gaps are skipped. All
windows are partitioned by the series keys and run on already reduced series (one row per key
and day or hour), whose length is bounded by the calendar rather than by the fact-table size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

Z95 = 1.959964
Z99 = 2.575829
#: Lags of a series that one task evaluates at once.
LAG_BLOCK = 1024


def _w(by: Sequence[str], t: str):
    return Window.partitionBy(*by).orderBy(t) if by else Window.orderBy(t)


def series_index(df: DataFrame, by: Sequence[str], t: str, name: str = "i") -> DataFrame:
    """Zero-based row position in ``t`` order within each series."""
    return df.withColumn(name, (F.row_number().over(_w(by, t)) - 1).cast("bigint"))


def rolling_mean(df: DataFrame, by: Sequence[str], t: str, y: str, n: int, name: str) -> DataFrame:
    """Trailing mean over the current and ``n - 1`` previous rows, NULL unless ``n`` values are present."""
    frame = _w(by, t).rowsBetween(1 - n, 0)
    return df.withColumn(name, F.when(F.count(y).over(frame) >= n, F.avg(y).over(frame)))


def rolling_mean_partial(df: DataFrame, by: Sequence[str], t: str, y: str, n: int, name: str) -> DataFrame:
    """Trailing mean over up to ``n`` rows, defined from the first row."""
    return df.withColumn(name, F.avg(y).over(_w(by, t).rowsBetween(1 - n, 0)))


def forward_mean(df: DataFrame, by: Sequence[str], t: str, y: str, n: int, name: str) -> DataFrame:
    """Mean of this and the next ``n - 1`` rows, labelled with the first row; NULL unless all exist."""
    frame = _w(by, t).rowsBetween(0, n - 1)
    return df.withColumn(name, F.when(F.count(y).over(frame) >= n, F.avg(y).over(frame)))


def linear_trend(df: DataFrame, by: Sequence[str], t: str, y: str) -> DataFrame:
    """Least-squares line of ``y`` against row position ``i`` per series, and each row's fitted value."""
    indexed = series_index(df, by, t)
    fit = indexed.groupBy(*by).agg(F.regr_slope(y, "i").alias("slope"), F.regr_intercept(y, "i").alias("intercept"))
    out = indexed.join(fit, list(by)) if by else indexed.crossJoin(F.broadcast(fit))
    return out.withColumn("fitted", F.col("intercept") + F.col("slope") * F.col("i"))


def seasonal_decompose(df: DataFrame, by: Sequence[str], t: str, y: str, period: int) -> DataFrame:
    """Classical additive decomposition: centred moving-average trend, mean seasonal profile
    (centred to sum to zero), residual. Series shorter than two periods get NULL components."""
    h = period // 2
    w = _w(by, t)
    indexed = series_index(df, by, t)
    n = F.count(F.lit(1)).over(Window.partitionBy(*by)) if by else F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    indexed = indexed.withColumn("_n", n)
    inside = (F.col("i") >= h) & (F.col("i") + h <= F.col("_n") - 1) & (F.col("_n") >= 2 * period)
    # Centred window sums from one running sum: sum(i-h..i+h) = S[i+h] - S[i-h-1]. A running sum
    # is a single pass, where a moving frame of width ``period`` would re-add every frame.
    indexed = indexed.withColumn("_cs", F.sum(y).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    window_sum = F.lead("_cs", h).over(w) - F.coalesce(F.lag("_cs", h + 1).over(w), F.lit(0.0))
    if period % 2:
        trend = window_sum / period
    else:
        trend = (window_sum - 0.5 * F.lag(y, h).over(w) - 0.5 * F.lead(y, h).over(w)) / period
    with_trend = indexed.withColumn("trend", F.when(inside, trend)).drop("_cs").withColumn("_phase", F.col("i") % period)
    detrended = with_trend.withColumn("_detr", F.col(y) - F.col("trend"))
    phase_means = detrended.groupBy(*by, "_phase").agg(F.avg("_detr").alias("_pm"))
    centre = phase_means.groupBy(*by).agg(F.avg("_pm").alias("_centre"))
    seasonal = phase_means.join(centre, list(by)) if by else phase_means.crossJoin(centre)
    seasonal = seasonal.select(*by, "_phase", (F.col("_pm") - F.col("_centre")).alias("_seasonal"))
    out = detrended.join(seasonal, [*by, "_phase"], "left")
    out = out.withColumn("seasonal", F.when(F.col("_n") >= 2 * period, F.col("_seasonal")))
    out = out.withColumn("residual", F.col(y) - F.col("trend") - F.col("seasonal"))
    return out.drop("_n", "_phase", "_detr", "_seasonal")


def _deviations(df: DataFrame, by: Sequence[str], t: str, y: str) -> DataFrame:
    indexed = series_index(df, by, t)
    stats = indexed.groupBy(*by).agg(F.avg(y).alias("_mean"), F.count(F.lit(1)).alias("n"))
    joined = indexed.join(stats, list(by)) if by else indexed.crossJoin(F.broadcast(stats))
    return joined.withColumn("_d", F.col(y) - F.col("_mean"))


def autocorrelation(df: DataFrame, by: Sequence[str], t: str, y: str, max_lag: int) -> DataFrame:
    """r(h) = sum d[i] d[i+h] / sum d[i]^2 for h = 1..max_lag, d the deviation from the series mean.

    Each row is repeated once per lag and matched to row ``i + h`` by an equi-join, so the work is
    ``n * max_lag`` per series and spreads over the cluster. A lag with no pairs gives 0; a
    constant series gives NULL. Returns (by..., lag, acf, n).
    """
    dev = _deviations(df, by, t, y)
    denom = dev.groupBy(*by).agg(F.sum(F.col("_d") * F.col("_d")).alias("_ss"), F.first("n").alias("n"))
    lagged = dev.select(*by, "i", "_d", F.explode(F.sequence(F.lit(1), F.lit(max_lag))).alias("lag"))
    lagged = lagged.withColumn("_j", F.col("i") + F.col("lag"))
    ahead = dev.select(*by, F.col("i").alias("_j"), F.col("_d").alias("_d2"))
    sums = lagged.join(ahead, [*by, "_j"]).groupBy(*by, "lag").agg(F.sum(F.col("_d") * F.col("_d2")).alias("_num"))
    lags = denom.select(*by, "_ss", "n", F.explode(F.sequence(F.lit(1), F.lit(max_lag))).alias("lag"))
    out = lags.join(sums, [*by, "lag"], "left")
    acf = F.when(F.col("_ss") > 0, F.coalesce(F.col("_num"), F.lit(0.0)) / F.col("_ss"))
    return out.select(*by, F.col("lag").cast("int"), acf.alias("acf"), "n")


def autocorrelation_all_lags(df: DataFrame, by: Sequence[str], t: str, y: str) -> DataFrame:
    """r(h) for every lag 1..n-1 of each series (and 0 at lag n), as :func:`autocorrelation`.

    All lags of a series cost O(n^2) products. The lags are dealt out in blocks of ``LAG_BLOCK``, each
    with a copy of the series, so a long series is the work of many tasks.
    """
    key_fields = [df.schema[k] for k in by]
    schema = T.StructType(key_fields + [T.StructField("lag", T.IntegerType()), T.StructField("acf", T.DoubleType()), T.StructField("n", T.LongType())])

    def lag_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, first in enumerate(batch["_first"].to_pylist()):
                d = np.asarray(batch["_series"][i].values)
                d = d - d.mean()
                n, total = len(d), float(d @ d)
                lags = np.arange(first, min(first + LAG_BLOCK, n + 1))
                acf = np.array([d[: n - h] @ d[h:] for h in lags.tolist()]) / (total or 1.0)
                keys = [pa.repeat(batch[k][i], len(lags)) for k in by]
                rest = [pa.array(lags, pa.int32()), pa.array(acf, mask=np.full(len(lags), total == 0)), pa.array(np.full(len(lags), n))]
                yield pa.RecordBatch.from_arrays([*keys, *rest], schema.names)

    ordered = F.transform(F.sort_array(F.collect_list(F.struct(F.col(t).alias("t"), F.col(y).cast("double").alias("y")))), lambda x: x["y"])
    series = df.groupBy(*by).agg(ordered.alias("_series"))
    blocks = series.select("*", F.explode(F.sequence(F.lit(1), F.size("_series"), F.lit(LAG_BLOCK))).alias("_first"))
    return blocks.repartition(*by, "_first").mapInArrow(lag_products, schema)


def bartlett_band(acf: DataFrame, by: Sequence[str] = (), z: float = Z95) -> DataFrame:
    """Bartlett band z * sqrt((1 + 2 * sum_{j<h} r(j)^2) / n) per lag; a running sum over lags."""
    w = _w(by, "lag").rowsBetween(Window.unboundedPreceding, -1)
    cum = F.coalesce(F.sum(F.col("acf") * F.col("acf")).over(w), F.lit(0.0))
    return acf.withColumn("band95", F.lit(z) * F.sqrt((F.lit(1.0) + 2 * cum) / F.col("n")))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def durbin_levinson(r: pd.Series) -> pd.Series:
    """Partial autocorrelations from autocorrelations r(1..K) by the Durbin-Levinson recursion.
    Lags after a zero denominator are NULL."""

    def one(rs):
        rs = [float(x) if x is not None else np.nan for x in rs]
        out = []
        phi_prev: list[float] = []
        for k in range(1, len(rs) + 1):
            if k == 1:
                pkk = rs[0]
                phi = [pkk]
            else:
                num = rs[k - 1] - sum(phi_prev[j - 1] * rs[k - j - 1] for j in range(1, k))
                den = 1.0 - sum(phi_prev[j - 1] * rs[j - 1] for j in range(1, k))
                if den == 0 or np.isnan(den):
                    out += [None] * (len(rs) - k + 1)
                    break
                pkk = num / den
                phi = [phi_prev[j - 1] - pkk * phi_prev[k - j - 1] for j in range(1, k)] + [pkk]
            out.append(None if np.isnan(pkk) else pkk)
            phi_prev = phi
        return out

    return r.apply(one)


def partial_autocorrelation(acf: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Yule-Walker partial autocorrelation per lag from the autocorrelation rows (by..., lag, acf, n).

    The autocorrelations of a series are gathered into one short array (its lag count), and the
    recursion runs once per series.
    """
    packed = acf.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("lag", "acf"))).alias("_r"), F.first("n").alias("n"))
    solved = packed.select(*by, "n", F.col("_r.lag").alias("_lags"), durbin_levinson(F.col("_r.acf")).alias("_p"))
    return solved.select(*by, "n", F.inline(F.arrays_zip(F.col("_lags").alias("lag"), F.col("_p").alias("pacf"))))
