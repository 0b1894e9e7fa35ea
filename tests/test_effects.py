import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stadtlab.operators.nearby import beside_places, nearest_places
from stadtlab.operators.regression import least_squares
from stadtlab.plans import effects, fleet
from tests.compare import check

PLACE = "name string, latitude double, longitude double"


def km(a, b):
    (lat1, lon1), (lat2, lon2) = (map(math.radians, x) for x in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("places", [1, 3, 200])
def test_nearest_places_match_all_pairs(spark, places):
    draw = random.Random(places)
    # A dense town, the rest of the globe, the poles and the date line.
    sites = [(f"s{i:03}", draw.uniform(47, 47.2), draw.uniform(8, 8.3)) if i % 3 else (f"s{i:03}", draw.uniform(-90, 90), draw.uniform(-180, 180)) for i in range(places)]
    sites += [("twin", *sites[0][1:]), ("off", 91.0, 8.0), ("none", None, 8.0)]
    points = [(draw.uniform(47, 47.2), draw.uniform(8, 8.3)) for _ in range(60)] + [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(30)]
    points += [(90.0, 5.0), (-90.0, 0.0), (10.0, 180.0), (10.0, -180.0), sites[0][1:]]
    odd = [(90.5, 0.0), (0.0, 181.0), (None, 1.0), points[0]]
    got = nearest_places(spark.createDataFrame(points + odd, "latitude double, longitude double"), spark.createDataFrame(sites, PLACE), "name").collect()
    found = {(r["latitude"], r["longitude"]): (r["name"], r["distance_km"]) for r in got}
    assert len(got) == len(found) == len(points)
    for point in points:
        distance, name = min((km(point, site), name) for name, *site in sites if name not in ("off", "none"))
        assert found[point][1] == pytest.approx(distance, abs=1e-6) and found[point][0] == name


def test_no_places_give_no_rows(spark):
    points = spark.createDataFrame([(1.0, 2.0)], "latitude double, longitude double")
    assert nearest_places(points, spark.createDataFrame([], PLACE), "name").collect() == []


def test_points_are_copied_only_to_cells_with_places(spark):
    cells = [F.floor(c) for c in "xyz"]
    points = spark.createDataFrame([(1, 0.5, 0.5, 0.5), (2, 9.5, 0.5, 0.5)], "id int, x double, y double, z double")
    homes = spark.createDataFrame([("a", 0, 0, 0), ("b", 0, 0, 0), ("c", 1, 1, -1), ("d", 3, 0, 0)], "name string, c0 bigint, c1 bigint, c2 bigint")
    found = beside_places(points, homes, cells).select("id", "c0", "c1", "c2").collect()
    assert sorted(map(tuple, found)) == [(1, 0, 0, 0), (1, 1, 1, -1)]


def test_least_squares_match_numpy(spark):
    draw = np.random.default_rng(4)
    n = 300
    x = np.stack([draw.normal(1e6, 3e4, n), draw.normal(0, 1e-3, n), draw.normal(10, 4, n)], 1)
    y = 5 + x @ [1e-4, 200, -2] + draw.normal(0, 3, n)
    rows = [("a", *map(float, r), float(t)) for r, t in zip(x, y, strict=True)]
    rows += [("b", float(i), 2.0 * i + 1, float(i % 7), float(i % 5)) for i in range(50)] + [("c", float(i), 3.0, float(i % 3), 1.0) for i in range(50)]
    rows += [("d", float(i), float(i * i), float(i % 3), 1.0) for i in range(4)] + [("a", None, 1.0, 1.0, 1.0)]
    got = {(r["k"], r["term"]): r for r in least_squares(spark.createDataFrame(rows, "k string, u double, v double, w double, y double").repartition(5), "y", ["u", "v", "w"], ["k"]).collect()}
    design = np.column_stack([np.ones(n), x])
    estimate, errors = np.linalg.lstsq(design, y)[0], None
    residual = y - design @ estimate
    scale = np.abs(design).max(0)
    errors = np.sqrt(np.diag(np.linalg.inv((design / scale).T @ (design / scale))) * (residual @ residual) / (n - 4)) / scale
    for i, term in enumerate(["intercept", "u", "v", "w"]):
        row = got["a", term]
        assert row["coefficient"] == pytest.approx(estimate[i], rel=1e-6) and row["std_error"] == pytest.approx(errors[i], rel=1e-6)
        assert row["t_stat"] == pytest.approx(estimate[i] / errors[i], rel=1e-6) and row["n"] == n
        assert row["r_squared"] == pytest.approx(1 - residual @ residual / ((y - y.mean()) ** 2).sum())
        # Dependent and constant predictors, and too few rows.
        assert all(tuple(got[k, term])[2:6] == (None,) * 4 and got[k, term]["n"] == m for k, m in (("b", 50), ("c", 50), ("d", 4)))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (effects.air_local_weather_hourly, effects.AIR_LOCAL_WEATHER_HOURLY_SQL),
        (effects.policy_event_effect, effects.POLICY_EVENT_EFFECT_SQL),
        (fleet.fuel_share_chart, fleet.FUEL_SHARE_CHART_SQL),
    ],
)
def test_jobs_match_reference_sql(spark, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    assert check(job(spark, path), sql, path, rel=1e-6, abs_tol=1e-6)


def test_events_without_data_keep_their_rows(spark, tmp_dir, sf001):
    for name in ("traffic_counts", "aq_hourly_raw"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{tmp_dir}/{name}.parquet")
    spark.createDataFrame([(dt.date(2022, 1, 1), "a")] * 2, "event_date date, label string").write.parquet(f"{tmp_dir}/policy_events.parquet")
    rows = effects.policy_event_effect(spark, tmp_dir).collect()
    assert len(rows) == 4 and {tuple(r)[3:] for r in rows} == {(0, 0, None, None, None)}


def test_model_has_a_row_for_every_term(spark, sf001):
    rows = effects.no2_traffic_weather_model(spark, sf001).collect()
    assert [r["term"] for r in rows] == ["intercept", *effects.MODEL_PREDICTORS] and rows[0]["n"] > 20
    assert all(r["std_error"] > 0 and 0 <= r["r_squared"] <= 1 for r in rows)
