import json
import os

import pytest

from stadtlab.operators.cleaning import AIR_MEASURES
from stadtlab.plans import  weather
from tests.compare import duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weather_medians_rank_error(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    from stadtlab.plans.sqlparts import CLEAN_WEATHER_SQL

    values = {}
    for s, p, y, v in duck(f"SELECT Standort, Parameter, year(Datum), Wert FROM ({CLEAN_WEATHER_SQL}) WHERE Wert IS NOT NULL AND Datum IS NOT NULL", folder):
        values.setdefault((s, p, y), []).append(v)
    got = weather.approx_weather_medians(spark, folder).collect()
    assert {(r.Standort, r.Parameter, r.year) for r in got} == set(values)
    for r in got:
        vs = values[(r.Standort, r.Parameter, r.year)]
        n = len(vs)
        assert r.readings == n
        assert sum(x < r.median for x in vs) <= 0.51 * n and sum(x <= r.median for x in vs) >= 0.49 * n


def _expected_documents(folder):
    """Brute force: parse every landed document with Python's json module."""
    keys = ["latitude", "longitude", "generationtime_ms", "utc_offset_seconds", "timezone", "timezone_abbreviation", "elevation"]
    good, bad = [], []
    for loc, name, fetched, content in duck("SELECT location_id, file_name, fetched_at, content FROM aq_documents", folder):
        try:
            doc = json.loads(content)
            h = doc["hourly"]
            assert isinstance(doc, dict) and all(k in doc for k in keys)
            arrays = [h["time"]] + [h[m] for m in AIR_MEASURES]
            assert all(isinstance(a, list) for a in arrays) and len({len(a) for a in arrays}) == 1
        except Exception:
            bad.append((name, fetched))
            continue
        for i, t in enumerate(h["time"]):
            good.append((loc, name, fetched, t.replace("T", " ") + ":00", *[h[m][i] for m in AIR_MEASURES]))
    return good, bad


def test_month_delta_export_replaces_only_its_month(spark, sf001, tmp_dir):
    out = os.path.join(tmp_dir, "delta")
    n_dec = weather.weather_month_delta_export(spark, sf001, as_of="2024-12-15", output=out).count()
    weather.weather_month_delta_export(spark, sf001, as_of="2024-11-15", output=out)
    weather.weather_month_delta_export(spark, sf001, as_of="2024-12-20", output=out)
    assert sorted(p for p in os.listdir(out) if p.startswith("month=")) == ["month=2024-11", "month=2024-12"]
    assert spark.read.json(os.path.join(out, "month=2024-12")).count() == n_dec
    empty = os.path.join(tmp_dir, "empty")
    assert weather.weather_month_delta_export(spark, sf001, as_of="1990-01-01", output=empty).count() == 0
    assert not os.path.exists(empty)
