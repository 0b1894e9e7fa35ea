import pytest
from tests.compare import check


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delivery_latency(spark, data_root, scale):
    from stadtlab.plans import traffic
    from stadtlab.plans.sqlparts import PARSED_TRAFFIC_SQL
    from tests.compare import assert_same_rows, duck

    folder = f"{data_root}/{scale}"
    got = traffic.traffic_delivery_latency(spark, folder).collect()
    exact = [(r.feed, r.month, r.readings, r.mean_delay_days, r.late_deliveries, r.corrections) for r in got]
    assert_same_rows(exact, duck(traffic.TRAFFIC_DELIVERY_LATENCY_EXACT_SQL, folder), rel=1e-9)
    delays = {}
    sql = f"SELECT feed, CAST(date_trunc('month', day) AS DATE), datediff('day', day, TRY_CAST(LieferDat AS DATE)) FROM ({PARSED_TRAFFIC_SQL}) WHERE TRY_CAST(LieferDat AS DATE) IS NOT NULL"
    for feed, month, d in duck(sql, folder):
        delays.setdefault((feed, month), []).append(d)
    for r in got:
        vs = delays[(r.feed, r.month)]
        n = len(vs)
        for q, v in ((0.5, r.median_delay_days), (0.9, r.p90_delay_days)):
            assert sum(x < v for x in vs) <= (q + 0.01) * n and sum(x <= v for x in vs) >= (q - 0.01) * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["no2_weekday_profile", "station_weather_sensitivity", "no2_traffic_hourly_alignment"])
def test_more_added_jobs_match_sql(spark, data_root, scale, name):
    from stadtlab.plans import analysis

    folder = f"{data_root}/{scale}"
    check(getattr(analysis, name)(spark, folder), getattr(analysis, name.upper() + "_SQL"), folder, rel=1e-7, abs_tol=1e-9)
