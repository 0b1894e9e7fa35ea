"""Running a stream over everything landed so far, restartable from its checkpoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stadtlab.session import ensure_checkpoint_dir
from stadtlab.sources.sinks import path_exists


def run_until_caught_up(stream: DataFrame, handle_batch: Callable[[DataFrame, int], None], checkpoint: str, name: str) -> None:
    """Process every file landed so far in micro-batches, then stop.

    The file source records which files each batch took in ``checkpoint``; a run stopped part way
    resumes with the next unprocessed files, and a batch that was cut short is replayed, which the
    batch handlers tolerate because each of their writes replaces rather than appends.
    """
    ensure_checkpoint_dir(stream.sparkSession)
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def start_continuous(stream: DataFrame, handle_batch: Callable[[DataFrame, int], None], checkpoint: str, name: str, interval: str = "1 minute"):
    """Start the same batch handler as a long-running query, one micro-batch per ``interval``;
    returns the ``StreamingQuery`` (stop it with ``query.stop()``, resume with the same checkpoint)."""
    ensure_checkpoint_dir(stream.sparkSession)
    return (
        stream.writeStream.queryName(name)
        .foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )


def write_batch_side_output(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a per-batch side output into its own ``batch_id=`` folder, replacing it on replay."""
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
