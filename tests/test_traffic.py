import pytest

from stadtlab.plans import traffic as t
from tests.compare import check, duck

CASES = [
    (t.traffic_timestamp_check, t.TRAFFIC_TIMESTAMP_CHECK_SQL),
    (t.traffic_site_completeness, t.TRAFFIC_SITE_COMPLETENESS_SQL),
    (t.traffic_latest_readings, t.TRAFFIC_LATEST_READINGS_SQL),
    (t.traffic_outage_runs, t.TRAFFIC_OUTAGE_RUNS_SQL),
    (t.traffic_peak_hour, t.TRAFFIC_PEAK_HOUR_SQL),
    (t.traffic_weekday_hour_profile, t.TRAFFIC_WEEKDAY_HOUR_PROFILE_SQL),
    (t.station_daily_totals, t.STATION_DAILY_TOTALS_SQL),
    (t.traffic_yearly_change, t.TRAFFIC_YEARLY_CHANGE_SQL),
    (t.top_stations_by_volume, t.TOP_STATIONS_BY_VOLUME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_traffic_matches_sql(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    rows = check(job(spark, folder), sql, folder, rel=1e-9)
    assert rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_sites_error_bound(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    est = {r.day: r.active_sites for r in t.approx_active_sites_per_day(spark, folder).collect()}
    exact = dict(duck(t.EXACT_ACTIVE_SITES_SQL, folder))
    assert set(est) == set(exact)
    errors = [abs(est[d] - exact[d]) / exact[d] for d in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_station_quantiles_rank_error(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    values = {}
    for zsid, v in duck("SELECT ZSID, AnzFahrzeuge FROM traffic_counts WHERE AnzFahrzeuge IS NOT NULL", folder):
        values.setdefault(zsid, []).append(v)
    for r in t.approx_station_count_quantiles(spark, folder).collect():
        vs = values[r.ZSID]
        n = len(vs)
        assert r.readings == n
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            below = sum(x < v for x in vs)
            at_most = sum(x <= v for x in vs)
            assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n


def test_versions_add_up_over_deliveries(spark, data_root, tmp_dir):
    rows = spark.read.parquet(f"{data_root}/odd/traffic_counts.parquet").orderBy("MSID", "MessungDatZeit", "LieferDat", "AnzFahrzeuge").limit(300)
    first, second, both = (f"{tmp_dir}/{x}" for x in ("first", "second", "both"))
    early = rows.where("crc32(concat(MSID, MessungDatZeit, LieferDat)) % 3 > 0")
    early.write.parquet(f"{first}/traffic_counts.parquet")
    rows.exceptAll(early).unionByName(early.limit(40)).write.parquet(f"{second}/traffic_counts.parquet")
    for part in (first, second):
        spark.read.parquet(f"{part}/traffic_counts.parquet").write.mode("append").parquet(f"{both}/traffic_counts.parquet")
    # The repeated load of a delivery changes nothing.
    for part in (first, second, first):
        got = t.traffic_latest_readings(spark, part, f"{tmp_dir}/table")
    expected = t.traffic_latest_readings(spark, both).collect()
    compared = ["MSID", "hour", "LieferDat", "AnzFahrzeuge", "AnzFahrzeugeStatus", "versions"]
    assert {tuple(r[x] for x in compared) for r in got.collect()} == {tuple(r[x] for x in compared) for r in expected}
    assert max(r["versions"] for r in expected) > 1


def test_gap_filling_deals_rows_out_once(spark, sf001):
    plan = t.traffic_gap_fill(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
