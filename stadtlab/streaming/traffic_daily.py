"""Streaming daily vehicle totals per measuring site, with late corrections replacing readings.

State below ``state_dir``:

* ``latest`` - one reading per site and hour (latest delivery date, then largest count, then
  greatest status), partitioned by month; each batch merges into the months it touches.
* ``daily`` - per site and day: vehicles and kept hours, recomputed for the touched months
  from ``latest`` after the merge.
* ``unparsable`` - per batch, the number of rows whose hour stamp does not parse.

Both merges are "greatest wins" and each write replaces whole month folders, so replays,
arrival order and batch boundaries do not change the result.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stadtlab.operators.cleaning import with_hour_stamp
from stadtlab.sources.sinks import best_per_key, output_path, path_exists, read_written, upsert_latest, write_partitioned
from stadtlab.sources.tables import read_landing_stream, read_table, read_table_stream
from stadtlab.streaming.runner import run_until_caught_up, start_continuous, write_batch_side_output

ORDER = ["LieferDat", "AnzFahrzeuge", "AnzFahrzeugeStatus"]


def _handle(spark: SparkSession, state_dir: str):
    latest_path = f"{state_dir}/latest"
    daily_path = f"{state_dir}/daily"
    bad_path = f"{state_dir}/unparsable"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Equal times have equal stamps, so stamps are parsed once for each reading that is left.
        rows = batch.select("MSID", "MessungDatZeit", F.col("LieferDat").try_cast("date").alias("LieferDat"), "AnzFahrzeuge", "AnzFahrzeugeStatus", F.lit(1).alias("rows"))
        read = best_per_key(rows, ["MSID", "MessungDatZeit"], ORDER, {"rows": F.count("*")})
        stamped = with_hour_stamp(read, "hour").drop("MessungDatZeit").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            unparsable = F.sum(F.when(F.col("hour").isNull(), F.col("rows")))
            counts = stamped.agg(F.coalesce(unparsable, F.lit(0)).alias("unparsable_rows"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"))
            write_batch_side_output(counts, bad_path, batch_id)
            best = stamped.where("hour is not null").select("MSID", "hour", *ORDER, F.trunc(F.to_date("hour"), "month").alias("month"))
            upsert_latest(spark, best, latest_path, ["MSID", "hour"], ORDER, "month")
            # There are no more months than the calendar has.
            touched = F.broadcast(best.select("month").distinct())
            latest = read_written(best, latest_path).join(touched, "month", "left_semi")
            daily = latest.groupBy("MSID", F.to_date("hour").alias("day"), "month").agg(
                F.sum("AnzFahrzeuge").alias("vehicles"), F.count(F.lit(1)).alias("hours")
            )
            write_partitioned(daily, daily_path, ["month"])
        finally:
            stamped.unpersist()

    return handle


def traffic_stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    checkpoint: str | None = None,
    landing_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily vehicles and kept hours per site from the stream of deliveries; restartable."""
    if landing_dir:
        stream = read_landing_stream(spark, landing_dir, read_table(spark, data_dir, "traffic_counts").schema, max_files_per_trigger)
    else:
        stream = read_table_stream(spark, data_dir, "traffic_counts", max_files_per_trigger)
    state = output_path(spark, state_dir, "traffic_stream_state")
    run_until_caught_up(stream, _handle(spark, state), checkpoint or f"{state}/_checkpoint", "traffic_daily")
    daily, none = f"{state}/daily", spark.createDataFrame([], "MSID string, day date, vehicles double, hours bigint")
    return read_written(none, daily) if path_exists(spark, daily) else none


def unparsable_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The side output: rows with an unparsable stamp, per micro-batch."""
    return spark.read.parquet(f"{state_dir}/unparsable")


def start_traffic_daily_totals(spark: SparkSession, landing_dir: str, schema, state_dir: str, checkpoint: str, interval: str = "5 minutes"):
    """Run the daily-totals maintenance continuously over ``landing_dir``; returns the running query."""
    stream = read_landing_stream(spark, landing_dir, schema)
    return start_continuous(stream, _handle(spark, state_dir), checkpoint, "traffic_daily", interval)
