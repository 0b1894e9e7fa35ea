"""Streaming latest valid reading per weather station and parameter.

Rows are cleaned as they arrive (file choice, quotes, wall-clock time, units, bounded values);
each micro-batch merges its best reading per station and parameter - greatest time, then
largest value - into a state table, so order, repeats and replays do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stadtlab.operators.cleaning import WEATHER_MIN_YEAR, clean_weather
from stadtlab.sources.sinks import best_per_key, output_path, path_exists, read_written, upsert_latest
from stadtlab.sources.tables import read_landing_stream, read_table, read_table_stream
from stadtlab.streaming.runner import run_until_caught_up

KEYS = ["Standort", "Parameter"]
ORDER = ["Datum", "Wert", "Einheit"]
#: Folders of the state table. They are named by a hash, as a text key may be empty or null.
BUCKETS = 16


def weather_stream_latest_values(
    spark: SparkSession,
    data_dir: str,
    min_year: int = WEATHER_MIN_YEAR,
    state_dir: str | None = None,
    checkpoint: str | None = None,
    landing_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The most recent valid reading of every station and parameter from the weather stream."""
    if landing_dir:
        stream = read_landing_stream(spark, landing_dir, read_table(spark, data_dir, "weather_readings").schema, max_files_per_trigger)
    else:
        stream = read_table_stream(spark, data_dir, "weather_readings", max_files_per_trigger)
    state = output_path(spark, state_dir, "weather_latest_state")
    table = f"{state}/latest"

    def handle(batch: DataFrame, batch_id: int) -> None:
        clean = clean_weather(batch, min_year).filter(F.col("Datum").isNotNull() & F.col("Wert").isNotNull())
        best = best_per_key(clean.select(*KEYS, *ORDER), KEYS, ORDER)
        best = best.withColumn("bucket", F.pmod(F.xxhash64(*KEYS), F.lit(BUCKETS)).cast("int")).persist()
        try:
            upsert_latest(spark, best, table, KEYS, ORDER, "bucket")
        finally:
            best.unpersist()

    run_until_caught_up(stream, handle, checkpoint or f"{state}/_checkpoint", "weather_latest")
    none = spark.createDataFrame([], "Standort string, Parameter string, Datum timestamp_ntz, Wert double, Einheit string")
    return read_written(none, table) if path_exists(spark, table) else none
