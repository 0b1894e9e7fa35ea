"""Jobs that write a table and read it back give no rows when nothing was written."""

import os

import pytest
from pyspark.sql import functions as F

from stadtlab.plans import  weather
from stadtlab.sources.tables import SOURCE_TABLES
from stadtlab.streaming.traffic_daily import traffic_stream_daily_totals
from stadtlab.streaming.weather_latest import weather_stream_latest_values


@pytest.fixture(scope="module")
def empty(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in SOURCE_TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_clean_weather_has_no_rejects(spark, data_root, tmp_dir):
    rows = spark.read.parquet(f"{data_root}/sf0.001/weather_readings.parquet").withColumn("Wert", F.lit("1.5"))
    rows.write.parquet(f"{tmp_dir}/weather_readings.parquet")
    assert weather.weather_value_rejects(spark, tmp_dir).collect() == []


def deliver(rows, landing):
    rows.coalesce(1).write.mode("append").parquet(landing)


def test_streams_go_on_after_a_delivery_without_usable_rows(spark, data_root, tmp_dir):
    source = f"{data_root}/sf0.001"
    readings = spark.read.parquet(f"{source}/weather_readings.parquet")
    counts = spark.read.parquet(f"{source}/traffic_counts.parquet")
    streams = [
        (weather_stream_latest_values, readings, readings.withColumn("source_file", F.lit("wx_stadt_h1_2019.csv"))),
        (traffic_stream_daily_totals, counts, counts.withColumn("MessungDatZeit", F.lit("n/a"))),
    ]
    for job, good, useless in streams:
        landing, state = (os.path.join(tmp_dir, job.__name__, x) for x in ("landing", "state"))
        deliver(useless.limit(50), landing)
        assert job(spark, source, state_dir=state, landing_dir=landing).collect() == []
        deliver(good, landing)
        found = sorted(map(str, job(spark, source, state_dir=state, landing_dir=landing).collect()))
        assert found and found == sorted(map(str, job(spark, source).collect()))
