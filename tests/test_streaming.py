import os

import pytest
from pyspark.sql import functions as F
from stadtlab.operators.traffic import latest_readings
from stadtlab.plans.common import cleaned_weather, parsed_traffic
from stadtlab.sources.tables import read_table
from stadtlab.streaming.air_snapshots import air_snapshot_stream, no2_stream_limit_hours
from stadtlab.streaming.traffic_daily import traffic_stream_daily_totals, unparsable_counts
from stadtlab.streaming.weather_latest import weather_stream_latest_values


def _land(spark, df, folder, parts, seed):
    """Split a table into ``parts`` files in a shuffled order, as separate deliveries."""
    shuffled = df.withColumn("_k", F.rand(seed)).orderBy("_k").drop("_k")
    shuffled.repartition(parts).write.parquet(folder)


def _rows(df):
    return sorted(map(str, (tuple(r) for r in df.collect())))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_traffic_stream_restart_matches_batch(spark, data_root, scale, tmp_dir):
    folder = f"{data_root}/{scale}"
    latest = latest_readings(parsed_traffic(spark, folder))
    expected = _rows(
        latest.groupBy("MSID", F.to_date("hour").alias("day")).agg(F.sum("AnzFahrzeuge").alias("vehicles"), F.count(F.lit(1)).alias("hours"))
    )
    staged = os.path.join(tmp_dir, "staged")
    _land(spark, read_table(spark, folder, "traffic_counts"), staged, 5, 3)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    state, ckpt = os.path.join(tmp_dir, "state"), os.path.join(tmp_dir, "ckpt")
    for f in files[:3]:
        os.rename(os.path.join(staged, f), os.path.join(landing, f))
    traffic_stream_daily_totals(spark, folder, state_dir=state, checkpoint=ckpt, landing_dir=landing, max_files_per_trigger=2).count()
    for f in files[3:]:
        os.rename(os.path.join(staged, f), os.path.join(landing, f))
    got = traffic_stream_daily_totals(spark, folder, state_dir=state, checkpoint=ckpt, landing_dir=landing, max_files_per_trigger=2)
    assert _rows(got) == expected
    bad = unparsable_counts(spark, state).agg(F.sum("unparsable_rows")).collect()[0][0]
    raw = read_table(spark, folder, "traffic_counts")
    assert bad == raw.count() - parsed_traffic(spark, folder).count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weather_stream_matches_batch(spark, data_root, scale, tmp_dir):
    folder = f"{data_root}/{scale}"
    clean = cleaned_weather(spark, folder).filter("Datum IS NOT NULL AND Wert IS NOT NULL")
    best = clean.groupBy("Standort", "Parameter").agg(F.max(F.struct("Datum", "Wert", "Einheit")).alias("b"))
    expected = _rows(best.select("Standort", "Parameter", "b.Datum", "b.Wert", "b.Einheit"))
    landing = os.path.join(tmp_dir, "landing")
    _land(spark, read_table(spark, folder, "weather_readings"), landing, 3, 11)
    got = weather_stream_latest_values(spark, folder, state_dir=os.path.join(tmp_dir, "s"), landing_dir=landing, max_files_per_trigger=1)
    assert _rows(got) == expected


def test_latest_weather_keeps_stations_with_an_empty_parameter(spark, sf001, tmp_dir):
    # Made-up readings, delivered one by one.
    schema = read_table(spark, sf001, "weather_readings").schema
    landing = os.path.join(tmp_dir, "landing")
    for station in ("A", "B"):
        row = {"source_file": "wx_stadt_h1_2024.csv", "Datum": "2024-05-01T10:00+0200", "Standort": station, "Parameter": "", "Intervall": "h1", "Einheit": "m", "Wert": "1.5", "Status": "bereinigt"}
        spark.createDataFrame([row], schema).write.mode("append").parquet(landing)
        got = weather_stream_latest_values(spark, sf001, state_dir=os.path.join(tmp_dir, "s"), landing_dir=landing)
    assert sorted((r.Standort, r.Parameter, r.Wert) for r in got.collect()) == [("A", "", 1.5), ("B", "", 1.5)]


def test_streams_over_table_defaults(spark, sf001):
    assert air_snapshot_stream(spark, sf001).count() > 0
    assert weather_stream_latest_values(spark, sf001).count() > 0


def test_continuous_query_processes_new_files_and_stops(spark, sf001, tmp_dir):
    import time

    from stadtlab.streaming.traffic_daily import start_traffic_daily_totals

    landing = os.path.join(tmp_dir, "landing")
    raw = read_table(spark, sf001, "traffic_counts")
    raw.limit(500).write.parquet(landing)
    state = os.path.join(tmp_dir, "state")
    query = start_traffic_daily_totals(spark, landing, raw.schema, state, os.path.join(tmp_dir, "ckpt"), interval="1 second")
    try:
        deadline = time.time() + 120
        while time.time() < deadline and not os.path.exists(os.path.join(state, "daily")):
            time.sleep(1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(os.path.join(state, "daily")).count() > 0
