import numpy as np
import pytest

from stadtlab.operators import timeseries as ts
from stadtlab.plans import timeseries as p
from tests.compare import check, duck

CASES = [
    (p.traffic_rolling_mean_30, p.TRAFFIC_ROLLING_MEAN_30_SQL),
    (p.traffic_linear_trend, p.TRAFFIC_LINEAR_TREND_SQL),
    (p.traffic_seasonal_decomposition, p.TRAFFIC_SEASONAL_DECOMPOSITION_SQL),
    (p.traffic_autocorrelation, p.TRAFFIC_AUTOCORRELATION_SQL),
    (p.traffic_seasonal_rolling_mean, p.TRAFFIC_SEASONAL_ROLLING_MEAN_SQL),
    (p.no2_autocorrelation, p.NO2_AUTOCORRELATION_SQL),
    (p.no2_rolling_7, p.NO2_ROLLING_7_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_timeseries_matches_sql(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    check(job(spark, folder), sql, folder, rel=1e-6, abs_tol=1e-6)


def test_decomposition_period_7(spark, sf001):
    check(p.traffic_seasonal_decomposition(spark, sf001, period=7), p.decomposition_sql(7), sf001, rel=1e-6, abs_tol=1e-6)


def _series(spark, values):
    return spark.createDataFrame([("s", i, float(v)) for i, v in enumerate(values)], "k string, t int, y double")


def test_decomposition_example(spark):
    rows = sorted(ts.seasonal_decompose(_series(spark, [1, 0, 2, 4, 3, 5]), ["k"], "t", "y", 3).collect(), key=lambda r: r.t)
    assert [r.trend for r in rows] == [None, 1, 2, 3, 4, None]
    assert [round(r.seasonal, 9) for r in rows] == [1, -1, 0, 1, -1, 0]
    assert all(r.residual is None or abs(r.residual) < 1e-12 for r in rows)


def test_acf_and_pacf_examples(spark):
    df = _series(spark, [1, 2, 3, 4, 5])
    acf = sorted(ts.autocorrelation(df, ["k"], "t", "y", 5).collect(), key=lambda r: r.lag)
    assert [round(r.acf, 9) for r in acf] == [0.4, -0.1, -0.4, -0.4, 0.0]
    full = sorted(ts.autocorrelation_all_lags(df, ["k"], "t", "y").collect(), key=lambda r: r.lag)
    assert [round(r.acf, 9) for r in full] == [0.4, -0.1, -0.4, -0.4, 0.0]
    pacf = sorted(ts.partial_autocorrelation(ts.autocorrelation(df, ["k"], "t", "y", 2), ["k"]).collect(), key=lambda r: r.lag)
    assert [round(r.pacf, 6) for r in pacf] == [0.4, -0.309524]


def test_constant_series_acf_is_null(spark):
    acf = ts.autocorrelation(_series(spark, [3, 3, 3]), ["k"], "t", "y", 2).collect()
    assert all(r.acf is None for r in acf)


def test_rolling_examples(spark):
    df = spark.createDataFrame([("s", i, v) for i, v in enumerate([1.0, 2.0, 4.0, 5.0, 6.0])], "k string, t int, y double")
    full = [r.m for r in sorted(ts.rolling_mean(df, ["k"], "t", "y", 3, "m").collect(), key=lambda r: r.t)]
    assert full == [None, None, pytest.approx(7 / 3), pytest.approx(11 / 3), 5.0]
    part = [r.m for r in sorted(ts.rolling_mean_partial(df, ["k"], "t", "y", 3, "m").collect(), key=lambda r: r.t)]
    assert part == [1.0, 1.5, pytest.approx(7 / 3), pytest.approx(11 / 3), 5.0]


def test_pacf_matches_numpy_yule_walker(spark, sf001):
    got = sorted(p.no2_partial_autocorrelation(spark, sf001).collect(), key=lambda r: r.lag)
    y = np.array([v for _, v in sorted(duck("SELECT day, no2 FROM (" + p.DAILY_NO2_SQL + ")", sf001))])
    d = y - y.mean()
    r = np.array([np.dot(d[:-h], d[h:]) / np.dot(d, d) for h in range(1, 31)])
    for k in range(1, 31):
        toeplitz = np.array([[1.0 if i == j else r[abs(i - j) - 1] for j in range(k)] for i in range(k)])
        phi = np.linalg.solve(toeplitz, r[:k])
        assert got[k - 1].pacf == pytest.approx(phi[-1], abs=1e-9)
    assert got[0].band95 == pytest.approx(1.959964 / np.sqrt(len(y)))
