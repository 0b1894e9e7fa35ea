"""Statistics as Spark aggregates: correlation, descriptive summaries and Welch's t-test."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Z95 = 1.959964
Z99 = 2.575829


def pearson(y: Column | str, x: Column | str) -> tuple[Column, Column]:
    """Aggregates (r, n) over the rows where both are present; r is NULL when n < 2 or a side is
    constant (``try_divide`` instead of the error ``corr`` raises in ANSI mode)."""
    yc = F.col(y) if isinstance(y, str) else y
    xc = F.col(x) if isinstance(x, str) else x
    n = F.regr_count(yc, xc)
    r = F.when(n >= 2, F.try_divide(F.regr_sxy(yc, xc), F.sqrt(F.regr_sxx(yc, xc) * F.regr_syy(yc, xc))))
    return r, n


class Moments(NamedTuple):
    """For each pair (i, j) of columns, over the rows where both have a value: their number, the mean
    and the squared deviations of column i, and the product of both columns' deviations."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, present: np.ndarray) -> Moments:
        """Masked cross-products of a whole batch; absent values are 0."""
        has = present.astype(float)
        centre = values.sum(0) / np.maximum(has.sum(0), 1)
        off = np.where(present, values - centre, 0.0)
        n, sums = has.T @ has, off.T @ has
        safe = np.maximum(n, 1)
        return cls(n, centre[:, None] + sums / safe, (off * off).T @ has - sums * sums / safe, off.T @ off - sums * sums.T / safe)

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        safe = np.maximum(n, 1)
        apart = np.where((self.n > 0) & (other.n > 0), other.mean - self.mean, 0.0)
        weight = self.n * other.n / safe
        mean = (self.n * self.mean + other.n * other.mean) / safe
        return Moments(n, mean, self.squares + other.squares + weight * apart * apart, self.products + other.products + weight * apart * apart.T)


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson correlation of every ordered pair of columns, as (x, y, r, n) rows.

    Each task reduces its rows to one set of moments, by matrix products over whole batches, so only
    a few numbers per task are shuffled whatever the input size. r is NULL for fewer than two rows or
    a constant side, and exactly 1 for a column with itself.
    """
    names = list(cols)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Moments(*np.zeros((4, len(names), len(names))))
        for batch in batches:
            if len(batch):
                present = np.column_stack([np.asarray(c.is_valid()) for c in batch.columns])
                total += Moments.of(np.column_stack([np.asarray(c.fill_null(0.0)) for c in batch.columns]), present)
        yield pa.RecordBatch.from_arrays([pa.array([x.ravel()]) for x in total], Moments._fields)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One row for each task of the first step.
        total = Moments(*np.zeros((4, len(names), len(names))))
        for batch in batches:
            for row in zip(*(batch[x].to_pylist() for x in Moments._fields), strict=True):
                total += Moments(*(np.array(x).reshape(len(names), -1) for x in row))
        varies = (total.n >= 2) & (total.squares > 1e-24 * total.n * total.mean**2)
        defined = varies & varies.T
        r = total.products / np.sqrt(np.where(defined, total.squares * total.squares.T, 1.0))
        np.fill_diagonal(r, 1.0)
        columns = [pa.array(np.repeat(names, len(names))), pa.array(names * len(names)), pa.array(r.ravel(), mask=~defined.ravel()), pa.array(total.n.ravel().astype(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["x", "y", "r", "n"])

    parts = df.select(*[F.col(c).cast("double") for c in names]).mapInArrow(reduce_rows, ", ".join(f"{x} array<double>" for x in Moments._fields))
    return parts.repartition(1).mapInArrow(combine, "x string, y string, r double, n bigint")


def describe(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample deviation, minimum, interpolated quartiles and maximum per group.

    ``percentile`` is exact with linear interpolation at p * (count - 1), as pandas' describe.
    """
    q = F.percentile(value, [0.25, 0.5, 0.75])
    return (
        df.groupBy(*by)
        .agg(
            F.count(value).alias("count"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("std"),
            F.min(value).alias("min"),
            q.alias("_q"),
            F.max(value).alias("max"),
        )
        .select(*by, "count", "mean", "std", "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max")
    )


def student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t: the regularised incomplete beta I(dof / (dof + t^2); dof/2, 1/2),
    evaluated in the JVM by commons-math."""
    x = dof / (dof + t * t)
    return F.call_function(
        "reflect", F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"), x, dof / 2, F.lit(0.5)
    ).cast("double")


def welch_ttest(df: DataFrame, group: str, value: str, first: str, second: str, by: Sequence[str] = (), alpha: float = 0.05) -> DataFrame:
    """Welch's two-sample t-test of ``first`` against ``second`` (values of ``group``) per ``by``."""

    def part(label, fn):
        return fn(F.when(F.col(group) == F.lit(label), F.col(value)))

    s = df.groupBy(*by).agg(
        part(first, F.count).alias("n1"),
        part(second, F.count).alias("n2"),
        part(first, F.avg).alias("m1"),
        part(second, F.avg).alias("m2"),
        part(first, F.var_samp).alias("v1"),
        part(second, F.var_samp).alias("v2"),
    )
    q1 = F.col("v1") / F.col("n1")
    q2 = F.col("v2") / F.col("n2")
    ok = (F.col("n1") >= 2) & (F.col("n2") >= 2) & ((F.col("v1") > 0) | (F.col("v2") > 0))
    t = F.when(ok, (F.col("m1") - F.col("m2")) / F.sqrt(q1 + q2))
    dof = F.when(ok, (q1 + q2) * (q1 + q2) / (q1 * q1 / (F.col("n1") - 1) + q2 * q2 / (F.col("n2") - 1)))
    out = s.withColumn("t_stat", t).withColumn("dof", dof)
    out = out.withColumn("p_value", F.when(ok, student_t_two_sided_p(F.col("t_stat"), F.col("dof"))))
    return out.withColumn("significant", F.col("p_value") < F.lit(alpha))
