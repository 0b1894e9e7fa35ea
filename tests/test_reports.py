"""Gap filling, revisions, forecasts, the air index, wind roses and the yearly report."""

import datetime as dt
import math

import numpy as np
import pytest

from stadtlab.operators.air_index import air_index
from stadtlab.operators.cleaning import AIR_MEASURES
from stadtlab.operators.site_forecast import forecast_sites
from stadtlab.operators.traffic import fill_gaps, published_revisions
from stadtlab.operators.wind import wind_rose
READING = "MSID string, ts timestamp_ntz, day date, LieferDat string, AnzFahrzeuge double"


def reading(site, ts, value, delivered="2024-01-01"):
    return site, ts, ts.date(), delivered, value


def test_estimates_come_from_readings_of_nearby_weeks_only(spark):
    start = dt.datetime(2024, 1, 1, 8)
    weeks = [None, 10.0, None, 0.0, None, None, None, None, None, None]
    rows = [reading("a", start + dt.timedelta(weeks=i), v) for i, v in enumerate(weeks)]
    rows += [reading("a", start + dt.timedelta(minutes=30), 99.0), reading("b", start, None)]
    got = {(r.MSID, r.hour): (r.vehicles, r.source, r.basis) for r in fill_gaps(spark.createDataFrame(rows, READING)).collect()}
    assert len(got) == 24 * 11
    at = [got["a", start + dt.timedelta(weeks=i)] for i in range(10)]
    assert at[:4] == [(5.0, "estimate", 2), (10.0, "reading", 0), (5.0, "estimate", 2), (0.0, "reading", 0)]
    assert at[5:] == [(5.0, "estimate", 2), (0.0, "estimate", 1), (0.0, "estimate", 1), (None, "none", 0), (None, "none", 0)]
    assert got["b", start] == (None, "none", 0)


def test_revisions_after_publication(spark):
    hours = [dt.datetime(2024, 1, 31, h) for h in range(4)]
    rows = [reading("a", hours[0], 10.0, "2024-02-01"), reading("a", hours[0], 20.0, "2024-03-03"), reading("a", hours[1], 5.0, "2024-03-02"), reading("a", hours[2], 15.0, "2024-03-03")]
    rows += [reading("a", hours[3], None, "2024-02-01"), reading("a", hours[3], 7.0, "no date"), reading("b", hours[0], 1.0, "2025-01-01")]
    got = {r.MSID: tuple(r)[2:] for r in published_revisions(spark.createDataFrame(rows * 2, READING)).collect()}
    assert got["a"] == (15.0, 40.0, 1, 1, pytest.approx(100 * (40 / 15 - 1))) and got["b"] == (None, 1.0, 1, 0, None)


def design(days):
    number = np.array([(d - dt.date(1970, 1, 1)).days for d in days], float)
    flags = [[d.weekday() == i for d in days] for i in range(6)]
    turn = 2 * math.pi * number / 365.25
    return np.column_stack([np.ones(len(days)), number - 19000, *np.array(flags, float), np.sin(turn), np.cos(turn)])


def test_forecasts_match_numpy(spark):
    draw = np.random.default_rng(1)
    days = [dt.date(2022, 1, 1) + dt.timedelta(days=i) for i in range(500)]
    lengths = {"long": days, "untested": days[:380], "short": days[:100], "no_sundays": [d for d in days if d.weekday() < 6]}
    values = {site: draw.integers(0, 50, (len(x), 24)).astype(float) + 5 * np.array([[d.weekday()] for d in x]) for site, x in lengths.items()}
    rows = [reading(site, dt.datetime(d.year, d.month, d.day, h), float(values[site][i, h])) for site, x in lengths.items() for i, d in enumerate(x) for h in range(24)]
    # A day with a missing hour is no input day.
    rows += [reading("long", dt.datetime(2024, 1, 1, h), 1.0 if h else None) for h in range(24)]
    got = {}
    for r in forecast_sites(spark.createDataFrame(rows, READING)).collect():
        got.setdefault(r.MSID, []).append(r)
    for site, x in lengths.items():
        found = sorted(got[site], key=lambda r: r.day)
        ahead = [x[-1] + dt.timedelta(days=i) for i in range(1, 29)]
        assert [r.day for r in found] == ahead and {r.days for r in found} == {len(x)}
        total = values[site].sum(1)
        if site in ("short", "no_sundays"):
            assert {(r.forecast, r.test_rmse) for r in found} == {(None, None)}
            continue
        assert [r.forecast for r in found] == pytest.approx(design(ahead) @ np.linalg.lstsq(design(x), total)[0], rel=1e-6)
        missed = design(x[-28:]) @ np.linalg.lstsq(design(x[:-28]), total[:-28])[0] - total[-28:]
        assert found[0].test_rmse == (pytest.approx(np.sqrt((missed**2).mean()), rel=1e-6) if site == "long" else None)


def test_air_grades_at_their_limits(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(start, {"nitrogen_dioxide": 40.0}), (start + dt.timedelta(hours=1), {"nitrogen_dioxide": 40.1, "ozone": 50.5}), (start + dt.timedelta(days=2), {}), (start + dt.timedelta(days=4), {"pm10": 300.0})]
    rows += [(start + dt.timedelta(days=5), {"pm10": 10.0}), (start + dt.timedelta(days=5, hours=-1), {"pm10": 70.0})]
    table = spark.createDataFrame([(ts, 47.0, 8.0, *map(v.get, AIR_MEASURES)) for ts, v in rows], "time timestamp_ntz, latitude double, longitude double, " + ", ".join(f"{x} double" for x in AIR_MEASURES))
    got = [(r.grade, r.pollutant) for r in air_index(table).orderBy("time").collect()]
    assert got == [(1, "nitrogen_dioxide"), (2, "nitrogen_dioxide"), (None, None), (6, "pm10"), (6, "pm10"), (2, "pm10")]


def test_wind_comes_from_the_nearest_station_that_has_it(spark):
    hours = [dt.datetime(2024, 1, 1, h) for h in range(4)]
    stations = spark.createDataFrame([("near", 47.0, 8.0), ("mid", 47.5, 8.0), ("far", -40.0, 100.0), ("lost", 95.0, 8.0)], "Standort string, latitude double, longitude double")
    winds = [("near", hours[0], 1.0, 337.5), ("far", hours[0], 9.0, 90.0), ("mid", hours[1], 2.0, 22.4), ("far", hours[1], 9.0, 90.0), ("far", hours[2], 3.0, 360.0), ("lost", hours[3], 5.0, 180.0)]
    no2 = [(47.01, 8.0, h, float(10 * i)) for i, h in enumerate(hours)] + [(None, 8.0, hours[0], 1.0)]
    got = wind_rose(spark.createDataFrame(no2, "latitude double, longitude double, time timestamp_ntz, no2 double"), spark.createDataFrame(winds, "Standort string, time timestamp_ntz, speed double, degrees double"), stations).collect()
    assert [tuple(r) for r in got] == [(47.01, 8.0, "N", 3, 10.0, 2.0)]
