import math

import pytest

from stadtlab.operators import stats
from stadtlab.plans import analysis as a
from tests.compare import check

CASES = [
    (a.daily_traffic_totals, a.DAILY_TRAFFIC_TOTALS_SQL),
    (a.daily_no2_series, a.DAILY_NO2_SERIES_SQL),
    (a.no2_traffic_daily_alignment, a.NO2_TRAFFIC_DAILY_ALIGNMENT_SQL),
    (a.no2_traffic_standardized, a.NO2_TRAFFIC_STANDARDIZED_SQL),
    (a.no2_traffic_overlap_clip, a.NO2_TRAFFIC_OVERLAP_CLIP_SQL),
    (a.seasonal_means, a.SEASONAL_MEANS_SQL),
    (a.describe_measure, a.DESCRIBE_MEASURE_SQL),
    (a.no2_traffic_lag_correlation, a.NO2_TRAFFIC_LAG_CORRELATION_SQL),
    (a.traffic_weather_daily, a.TRAFFIC_WEATHER_DAILY_SQL),
    (a.no2_weather_daily, a.NO2_WEATHER_DAILY_SQL),
    (a.pollutant_correlation_matrix, a.POLLUTANT_CORRELATION_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_analysis_matches_sql(spark, sf001, job, sql):
    assert check(job(spark, sf001), sql, sf001, rel=1e-7, abs_tol=1e-7)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_analysis_on_odd_rows(spark, odd, job, sql):
    check(job(spark, odd), sql, odd, rel=1e-7, abs_tol=1e-7)


def test_welch_example(spark):
    rows = [("s", float(v)) for v in (1, 2, 3, 4, 5)] + [("w", float(v)) for v in (2, 4, 6, 8, 10)]
    df = spark.createDataFrame(rows, "g string, v double")
    r = stats.welch_ttest(df, "g", "v", "s", "w").collect()[0]
    assert r.t_stat == pytest.approx(-1.897367, abs=1e-6)
    assert r.dof == pytest.approx(5.882353, abs=1e-6)
    assert r.p_value == pytest.approx(0.107531, abs=1e-6)
    assert r.significant is False


def test_pearson_example_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (4.0, 4.0), (None, 9.0), (7.0, None)], "x double, y double")
    m = {(r.x, r.y): (r.r, r.n) for r in stats.correlation_matrix(df, ["x", "y"]).collect()}
    assert m[("x", "y")][0] == pytest.approx(0.928571, abs=1e-6) and m[("x", "y")][1] == 3
    assert m[("y", "x")] == m[("x", "y")]
    assert m[("x", "x")] == (1.0, 4)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "x double, y double")
    cm = {(r.x, r.y): r.r for r in stats.correlation_matrix(const, ["x", "y"]).collect()}
    assert cm[("x", "y")] is None and cm[("x", "x")] is None


def test_describe_quartiles(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 10)], "v double")
    r = stats.describe(df, "v").collect()[0]
    assert (r.q25, r.q50, r.q75) == (1.75, 2.5, 4.75)
    assert r.std == pytest.approx(math.sqrt(((1 - 4) ** 2 + (2 - 4) ** 2 + (3 - 4) ** 2 + 36) / 3))


def test_standardize_example(spark):
    from stadtlab.operators.series import standardize

    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, 5.0)], "d int, a double, b double")
    rows = sorted(standardize(df, ["a", "b"]).collect())
    assert [round(r.z_a, 6) for r in rows] == [-1.224745, 0.0, 1.224745]
    assert [r.z_b for r in rows] == [0.0, 0.0, 0.0]


def test_correlations_match_numpy_over_many_batches(spark):
    import numpy as np

    draw = np.random.default_rng(2)
    values = draw.normal(1e5, 3, (3000, 4)) * [1, 1e-3, 5, 1]
    values[:, 2] += 4 * values[:, 0]
    missing = draw.random(values.shape) < [0, 0.3, 0.5, 1]
    rows = [tuple(None if gone else float(x) for x, gone in zip(*row, strict=True)) for row in zip(values, missing, strict=True)]
    got = {(r.x, r.y): (r.r, r.n) for r in stats.correlation_matrix(spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(6), list("abcd")).collect()}
    assert len(got) == 16
    for i, x in enumerate("abcd"):
        for j, y in enumerate("abcd"):
            both = ~missing[:, i] & ~missing[:, j]
            assert got[x, y][1] == both.sum()
            assert got[x, y][0] == (pytest.approx(np.corrcoef(values[both, i], values[both, j])[0, 1], abs=1e-9) if "d" not in (x, y) else None)
