import pytest
from pyspark.sql import functions as F

from stadtlab.operators import timeseries as ts
from stadtlab.plans import analysis, dashboards, fleet, timeseries, traffic

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_reaches_the_scan(spark, sf001):
    plan = _plan(dashboards.pollutant_gauges(spark, sf001))
    assert "GreaterThanOrEqual(time,2024-12-30)" in plan and "LessThan(time,2024-12-31)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(analysis.daily_traffic_totals(spark, sf001))
    assert "ReadSchema: struct<feed:string,MessungDatZeit:string,AnzFahrzeuge:double>" in plan
    assert "EqualTo(feed,city)" in plan


@pytest.mark.parametrize(
    "job",
    [
        dashboards.hourly_temperature_profile,
        dashboards.monthly_gas_means,
        analysis.no2_traffic_standardized,
        analysis.summer_winter_ttest,
        analysis.pollutant_correlation_matrix,
        traffic.station_daily_totals,
        traffic.traffic_outage_runs,
        timeseries.traffic_seasonal_decomposition,
        timeseries.no2_autocorrelation,
        fleet.fleet_total_cross_validation,
    ],
    ids=lambda j: j.__name__,
)
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_grouped_run_equals_separate_runs(spark, sf001):
    daily = timeseries.site_daily(spark, sf001).cache()
    sites = [r.MSID for r in daily.select("MSID").distinct().limit(3).collect()]
    together = ts.rolling_mean(daily, ["MSID"], "day", "vehicles", 30, "r").filter(F.col("MSID").isin(*sites))
    apart = None
    for s in sites:
        one = ts.rolling_mean(daily.filter(F.col("MSID") == s), ["MSID"], "day", "vehicles", 30, "r")
        apart = one if apart is None else apart.unionByName(one)
    assert sorted(map(tuple, together.collect())) == sorted(map(tuple, apart.collect()))
    daily.unpersist()


def test_decomposition_adds_up(spark, sf001):
    out = timeseries.traffic_seasonal_decomposition(spark, sf001, period=7)
    bad = out.filter(F.col("trend").isNotNull() & (F.abs(F.col("trend") + F.col("seasonal") + F.col("residual") - F.col("vehicles")) > 1e-6))
    assert bad.count() == 0
    assert out.filter(F.col("trend").isNotNull()).count() > 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    base = sorted(map(tuple, traffic.station_daily_totals(spark, sf001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(map(tuple, traffic.station_daily_totals(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


@pytest.mark.parametrize(
    "job,partial",
    [
        (traffic.station_daily_totals, "partial_sum"),
        (traffic.traffic_weekday_hour_profile, "partial_avg"),
        (traffic.approx_station_count_quantiles, "partial_percentile_approx"),
        (traffic.top_stations_by_volume, "partial_sum"),
    ],
    ids=lambda x: getattr(x, "__name__", x),
)
def test_station_aggregates_combine_before_the_shuffle(spark, sf001, job, partial):
    plan = _plan(job(spark, sf001))
    assert partial in plan
    assert plan.index(partial) > plan.index("Exchange")


def test_hot_station_is_summed_exactly(spark):
    import datetime as dt

    from stadtlab.operators.traffic import station_daily_totals

    # Made-up readings: one station holds most rows of the day.
    rows = [("Z1", f"M{i % 7}", dt.datetime(2024, 1, 1, i % 24), 1.0) for i in range(3000)]
    rows += [("Z2", "M9", dt.datetime(2024, 1, 1, 5), None), ("Z2", "M9", dt.datetime(2024, 1, 1, 6), 4.0)]
    df = spark.createDataFrame(rows, "ZSID string, MSID string, ts timestamp_ntz, AnzFahrzeuge double").withColumn("day", F.to_date("ts"))
    got = {r.ZSID: r for r in station_daily_totals(df.repartition(5)).collect()}
    assert (got["Z1"].vehicles, got["Z1"].sites, got["Z1"].readings, got["Z1"].missing) == (3000.0, 7, 3000, 0)
    assert (got["Z2"].vehicles, got["Z2"].sites, got["Z2"].readings, got["Z2"].missing) == (4.0, 1, 2, 1)
