import pytest

from stadtlab.plans import dashboards as d
from tests.compare import check

CASES = [
    (d.hourly_temperature_profile, d.HOURLY_TEMPERATURE_PROFILE_SQL),
    (d.station_daily_extremes, d.STATION_DAILY_EXTREMES_SQL),
    (d.current_month_daily_weather, d.CURRENT_MONTH_DAILY_WEATHER_SQL),
    (d.pollutant_gauges, d.POLLUTANT_GAUGES_SQL),
    (d.daily_pollutant_means, d.DAILY_POLLUTANT_MEANS_SQL),
    (d.monthly_gas_means, d.MONTHLY_GAS_MEANS_SQL),
    (d.humidity_wind_history, d.HUMIDITY_WIND_HISTORY_SQL),
    (d.rain_history, d.RAIN_HISTORY_SQL),
    (d.yearly_air_means, d.YEARLY_AIR_MEANS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_dashboard_matches_sql(spark, sf001, job, sql):
    rows = check(job(spark, sf001), sql, sf001)
    assert rows, "expected a non-empty result on the test tables"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_dashboard_on_odd_rows(spark, odd, job, sql):
    check(job(spark, odd), sql, odd)


def test_curated_weather_input_gives_same_panels(spark, sf001, tmp_dir):
    import os

    from stadtlab.plans.weather import weather_ingest
    from stadtlab.sources.sinks import local_warehouse_url

    curated = weather_ingest(spark, sf001, output=os.path.join(tmp_dir, "w"), warehouse_url=local_warehouse_url(spark))
    for job in (d.hourly_temperature_profile, d.station_daily_extremes, d.current_month_daily_weather):
        a = sorted(map(str, job(spark, sf001).collect()))
        b = sorted(map(str, job(spark, sf001, weather=curated).collect()))
        assert a == b
    plan = d.hourly_temperature_profile(spark, sf001, weather=curated)._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.find("PushedFilters") :]
    assert "In(Standort" in pushed and "GreaterThanOrEqu" in pushed


def test_weather_time_prefilter_keeps_every_parsable_variant(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from stadtlab.operators.cleaning import weather_time_prefilter
    from stadtlab.functions import strip_quotes, wall_clock

    # Made-up stamp variants of the kind a landed file may hold.
    texts = [
        "2024-03-05T10:00+0100", '"2024-03-05T10:00+0100"', " 2024-03-05T10:00+0100", "2024-3-5T10:00+0100",
        "2024-03-5T10:00+0100", "2024-3-05 10:00", "+2024-03-05T10:00", "02024-03-05T10:00", "2024-03-05",
        "2024-3", "2024-03", "2024", "2024-03-06T00:00+0100", "2024-03-04T23:00+0100", "2024-13-05T10:00", "n/a", "",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "Datum string")
    start, end = dt.date(2024, 3, 5), dt.date(2024, 3, 6)
    parsed = df.withColumn("t", wall_clock(strip_quotes("Datum")))
    in_range = parsed.filter((F.col("t") >= F.lit("2024-03-05 00:00:00").cast("timestamp_ntz")) & (F.col("t") < F.lit("2024-03-06 00:00:00").cast("timestamp_ntz")))
    kept = parsed.filter(weather_time_prefilter(start, end))
    missing = in_range.join(kept, "Datum", "left_anti").collect()
    assert missing == [] and in_range.count() >= 5
