"""Streaming refresh of the hourly air table from landed monthly documents.

State is one table below ``state_dir``: ``snapshots``, the winning document per location and month
named in the file: greatest ``fetched_at``, then greatest content text. The hourly rows are
flattened from it on reading, so winners and rows always agree. A batch rewrites the months that it
touches, with all their locations; a replayed batch finds the same winners, so the result does not
depend on batch boundaries, arrival order or restarts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stadtlab.operators.air_documents import HOURLY_COLUMNS, check_documents, flatten_documents, rejected_documents, snapshot_month
from stadtlab.sources.sinks import best_per_key, output_path, path_exists, write_partitioned
from stadtlab.sources.tables import read_landing_stream, read_table, read_table_stream
from stadtlab.streaming.runner import run_until_caught_up, start_continuous, write_batch_side_output

# Default NO2 limit for the alert list: the WHO 2021 guideline level for a 24-hour mean, µg/m³.
NO2_LIMIT = 25.0
SNAPSHOT_KEYS = ["location_id", "snap_month"]


def _handle(spark: SparkSession, state_dir: str):
    snapshots_path = f"{state_dir}/snapshots"
    rejects_path = f"{state_dir}/rejects"

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = check_documents(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch_side_output(rejected_documents(checked), rejects_path, batch_id)
            good = checked.filter(F.col("reject_reason").isNull()).withColumn("snap_month", snapshot_month())
            winners = best_per_key(good.select(*SNAPSHOT_KEYS, "fetched_at", "content", "file_name"), SNAPSHOT_KEYS, ["fetched_at", "content"])
            if path_exists(spark, snapshots_path):
                known = spark.read.schema(winners.schema).parquet(snapshots_path)
                touched = known.join(good.select("snap_month").distinct(), "snap_month", "left_semi")
                winners = best_per_key(touched.select(*winners.columns).union(winners), SNAPSHOT_KEYS, ["fetched_at", "content"])
            write_partitioned(winners.checkpoint(eager=True), snapshots_path, ["snap_month"])
        finally:
            checked.unpersist()

    return handle


def refresh_from_stream(spark: SparkSession, stream: DataFrame, state_dir: str, checkpoint: str) -> DataFrame:
    """Consume every landed document of ``stream`` and return the hourly table of winners."""
    run_until_caught_up(stream, _handle(spark, state_dir), checkpoint, "air_snapshots")
    snapshots = f"{state_dir}/snapshots"
    fields = ["location_id", "fetched_at", "content", "file_name"]
    kinds = StructType([stream.schema[x] for x in fields])
    winners = spark.read.schema(kinds).parquet(snapshots) if path_exists(spark, snapshots) else spark.createDataFrame([], kinds)
    return flatten_documents(check_documents(winners)).select(*HOURLY_COLUMNS)


def air_snapshot_stream(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    checkpoint: str | None = None,
    landing_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Flatten newly landed air documents as they arrive and keep, per location and month, the rows
    of the newest valid snapshot; restartable from ``checkpoint``."""
    if landing_dir:
        schema = read_table(spark, data_dir, "aq_documents").schema
        stream = read_landing_stream(spark, landing_dir, schema, max_files_per_trigger)
    else:
        stream = read_table_stream(spark, data_dir, "aq_documents", max_files_per_trigger)
    state = output_path(spark, state_dir, "air_snapshot_state")
    return refresh_from_stream(spark, stream, state, checkpoint or f"{state}/_checkpoint")


def no2_stream_limit_hours(
    spark: SparkSession,
    data_dir: str,
    limit: float = NO2_LIMIT,
    state_dir: str | None = None,
    checkpoint: str | None = None,
    landing_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hours whose current NO2 value (newest snapshot) is above ``limit``, from the document stream."""
    hourly = air_snapshot_stream(spark, data_dir, state_dir, checkpoint, landing_dir, max_files_per_trigger)
    over = hourly.filter(F.col("nitrogen_dioxide").isNotNull() & (F.col("nitrogen_dioxide") > F.lit(float(limit))))
    return over.select("location_id", "time", "nitrogen_dioxide", "fetched_at")


def start_air_snapshot_refresh(spark: SparkSession, landing_dir: str, schema, state_dir: str, checkpoint: str, interval: str = "5 minutes"):
    """Run the snapshot refresh continuously over ``landing_dir``; returns the running query."""
    stream = read_landing_stream(spark, landing_dir, schema)
    return start_continuous(stream, _handle(spark, state_dir), checkpoint, "air_snapshots", interval)
