"""Least squares with several predictors, from one row of moments per group."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Share of a predictor's variance that the others must leave unexplained.
LEAST_OWN_SHARE = 1e-10
RESULT = "term string, coefficient double, std_error double, t_stat double, r_squared double, n bigint"


def solve(n: int, means: np.ndarray, covariances: np.ndarray) -> tuple[np.ndarray, np.ndarray, float | None] | None:
    """Estimates and standard errors, the intercept's first, and r squared; the target is the last variable.

    None if there are too few rows, or if a predictor is constant or a combination of the others.
    """
    k = len(means) - 1
    variances = np.diag(covariances)
    if n < k + 2 or (variances[:k] <= 1e-24 * means[:k] ** 2).any():
        return None
    # Scaled to a correlation matrix, so that the units of the predictors don't matter.
    scale = np.sqrt(variances[:k])
    correlations = covariances[:k, :k] / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlations)[0] < LEAST_OWN_SHARE:
        return None
    inverse = np.linalg.inv(correlations) / np.outer(scale, scale)
    slopes = inverse @ covariances[:k, k]
    total = n * variances[k]
    errors = max(0.0, total - n * slopes @ covariances[:k, k])
    residual = errors / (n - k - 1)
    own = np.append(1 + means[:k] @ inverse @ means[:k], np.diag(inverse)) / n
    return np.append(means[k] - slopes @ means[:k], slopes), np.sqrt(residual * own), 1 - errors / total if total > 0 else None


def least_squares(df: DataFrame, target: str, predictors: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Fit target = intercept + sum of coefficient * predictor for each group of ``by``.

    Rows with a NULL among these columns are left out. Returns one row per term: its coefficient,
    standard error and t statistic, and the group's r_squared and n. Where no single best fit exists,
    all but n is NULL; without ``by`` that holds for no rows at all, too.

    Spark combines counts, means and covariances before its shuffle; the fit itself takes one row.
    """
    names = [*predictors, target]
    used = df.dropna(subset=names).select(*by, *[F.col(x).cast("double").alias(x) for x in names])
    pairs = [F.covar_pop(a, b) for a in names for b in names]
    moments = used.groupBy(*by).agg(F.count("*").alias("_n"), F.array(*[F.avg(x) for x in names]).alias("_means"), F.array(*pairs).alias("_pairs"))

    schema = StructType([*used.select(*by).schema.fields, *StructType.fromDDL(RESULT).fields])

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.to_dict("records"):
                means, pairs = (np.array(row[x], float) for x in ("_means", "_pairs"))
                fitted = solve(row["_n"], means, pairs.reshape(len(names), -1))
                for i, term in enumerate(["intercept", *predictors]):
                    values = [None] * 4
                    if fitted:
                        value, error = fitted[0][i], fitted[1][i]
                        values = [value, error, value / error if error > 0 else None, fitted[2]]
                    rows.append([*(row[x] for x in by), term, *values, row["_n"]])
            yield pd.DataFrame(rows, columns=schema.names)

    return moments.mapInPandas(fit, schema)
