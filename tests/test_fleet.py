import hashlib
import math

import numpy as np
import pytest
from stadtlab.plans import fleet as f
from tests.compare import check, duck

CASES = [
    (f.fuel_share_events, f.FUEL_SHARE_EVENTS_SQL),
    (f.fleet_size_yoy_change, f.FLEET_SIZE_YOY_CHANGE_SQL),
    (f.fleet_holdout_split, f.FLEET_HOLDOUT_SPLIT_SQL),
    (f.fuel_share_trend_fit, f.FUEL_SHARE_TREND_FIT_SQL),
    (f.fuel_share_forecast, f.FUEL_SHARE_FORECAST_SQL),
    (f.fleet_table_build, f.FLEET_TABLE_BUILD_SQL),
    (f.fleet_indicator_coverage, f.FLEET_INDICATOR_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fleet_matches_sql(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    check(job(spark, folder), sql, folder, rel=1e-7, abs_tol=1e-7)


def _totals(folder):
    rows = duck(
        "SELECT BFS_NR, INDIKATOR_JAHR, SUM(INDIKATOR_VALUE) FROM fleet_indicators WHERE source_file = 'car_count.csv' "
        "GROUP BY 1, 2 HAVING COUNT(INDIKATOR_VALUE) > 0",
        folder,
    )
    out = {}
    for b, y, t in rows:
        out.setdefault(b, {})[y] = t
    return out


def _split(years):
    order = sorted(years, key=lambda y: (hashlib.md5(f"42:{y}".encode()).hexdigest(), y))
    n_test = math.ceil(0.2 * len(order))
    return order[n_test:], order[:n_test], order


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quadratic_models_match_polyfit(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    totals = _totals(folder)
    fits = {r.BFS_NR: r for r in f.fleet_total_quadratic_fit(spark, folder).collect()}
    curves = {}
    for r in f.fleet_total_fitted_curve(spark, folder).collect():
        curves.setdefault(r.BFS_NR, {})[r.point] = (r.x, r.y)
    forecasts = {}
    for r in f.fleet_total_forecast(spark, folder).collect():
        forecasts.setdefault(r.BFS_NR, {})[r.year] = (r.prediction, r.smoothed)
    assert set(fits) == set(totals)
    for region, series in totals.items():
        train, test, _ = _split(series)
        got = fits[region]
        assert (got.n_train, got.n_test) == (len(train), len(test))
        if len(set(train)) < 3:
            assert got.c0 is None
            assert region not in curves and region not in forecasts
            continue
        c2, c1, c0 = np.polyfit(np.array(train, float), np.array([series[y] for y in train]), 2)

        def pred(x, c0=c0, c1=c1, c2=c2):
            return c0 + c1 * x + c2 * x * x

        scale_y = max(abs(v) for v in series.values()) or 1.0
        for x in (min(series), max(series), 2030):
            assert abs((got.c0 + got.c1 * x + got.c2 * x * x) - pred(x)) <= 1e-6 * scale_y
        errs = [pred(y) - series[y] for y in test]
        assert got.mae == pytest.approx(np.mean(np.abs(errs)), rel=1e-6, abs=1e-6 * scale_y)
        assert got.rmse == pytest.approx(math.sqrt(np.mean(np.square(errs))), rel=1e-6, abs=1e-6 * scale_y)
        lo, hi = min(series), max(series)
        assert len(curves[region]) == 500
        assert curves[region][0][0] == lo and curves[region][499][0] == hi
        last = max(series)
        years = list(range(last + 1, 2031))
        assert sorted(forecasts.get(region, {})) == years
        for i, y in enumerate(years):
            p, s = forecasts[region][y]
            assert p == pytest.approx(pred(y), rel=1e-6, abs=1e-6 * scale_y)
            if i + 2 < len(years):
                assert s == pytest.approx(np.mean([pred(y), pred(y + 1), pred(y + 2)]), rel=1e-6, abs=1e-6 * scale_y)
            else:
                assert s is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cross_validation_matches_numpy(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    totals = _totals(folder)
    got = {}
    for r in f.fleet_total_cross_validation(spark, folder).collect():
        got[(r.BFS_NR, r.fold)] = r
    expected_regions = set()
    for region, series in totals.items():
        train, _, order = _split(series)
        train_ordered = [y for y in order if y in set(train)]
        m = len(train_ordered)
        if m < 5:
            continue
        expected_regions.add(region)
        sizes = [m // 5 + (1 if i < m % 5 else 0) for i in range(5)]
        start = 0
        rmses = []
        for fold, size in enumerate(sizes, start=1):
            held = train_ordered[start : start + size]
            rest = [y for y in train_ordered if y not in held]
            start += size
            r = got[(region, fold)]
            assert r.fold_size == size
            if len(set(rest)) < 3:
                assert r.rmse is None
                continue
            coef = np.polyfit(np.array(rest, float), np.array([series[y] for y in rest]), 2)
            e = np.polyval(coef, np.array(held, float)) - np.array([series[y] for y in held])
            rmse = math.sqrt(np.mean(e * e))
            rmses.append(rmse)
            assert r.rmse == pytest.approx(rmse, rel=1e-5, abs=1e-6 * max(series.values()))
        for fold in range(1, 6):
            assert got[(region, fold)].mean_rmse == pytest.approx(np.mean(rmses), rel=1e-5, abs=1e-6 * max(series.values()))
    assert {k[0] for k in got} == expected_regions


def test_share_forecast_smoothing_then_clipping(spark):
    from stadtlab.operators.timeseries import rolling_mean_partial
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1, 2025, 90.0), (1, 2026, 104.0), (1, 2027, 118.0)], "k int, year int, raw double")
    s = rolling_mean_partial(df, ["k"], "year", "raw", 2, "s").withColumn("f", F.least(F.greatest("s", F.lit(0.0)), F.lit(100.0)))
    assert [r.f for r in s.orderBy("year").collect()] == [90.0, 97.0, 100.0]


def test_yoy_example(spark):
    from stadtlab.operators.traffic import yoy_change

    df = spark.createDataFrame([(1, 2000 + i, v) for i, v in enumerate([100.0, 110.0, 0.0, 5.0])], "k int, year int, total double")
    got = [r.change_pct for r in yoy_change(df, ["k"], "year", "total").orderBy("year").collect()]
    assert got[0] is None and got[1] == pytest.approx(10) and got[2] == pytest.approx(-100) and got[3] is None
