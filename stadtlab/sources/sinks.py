"""Table sinks: partitioned Parquet writes, latest-wins upserts and appends to the warehouse.

Partitioned writes use dynamic partition overwrite, so a job replaces exactly the partitions its
input touches and leaves the others alone; a rerun with the same input gives the same table.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stadtlab.session import ensure_checkpoint_dir, scratch_path


def output_path(spark: SparkSession, path: str | None, name: str) -> str:
    """The caller's path, or a new folder below the shared checkpoint folder."""
    return path or scratch_path(spark, name)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


#: A writing task is sent at most so much, as compressed for the shuffle; repetitive rows take many times that in
#: memory. It keeps several files open, so that it need not sort its rows by partition first.
WRITE_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m", "spark.sql.maxConcurrentOutputFileWriters": "32"}


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Use ``settings`` within a block, and the session's own ones again afterwards."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_partitioned(
    df: DataFrame, path: str, partition_cols: Sequence[str], fmt: str = "parquet", max_records_per_file: int = 5_000_000, few_values: bool = False
) -> None:
    """Replace the partitions present in ``df``; others stay.

    Rows are clustered by the partition columns with a REBALANCE hint: adaptive execution splits
    an oversized partition value (a busy month) over several tasks and merges small ones, so each
    task writes few, reasonably sized files and no task receives a whole large partition.
    Where the partition columns have only a few values, ``few_values`` leaves the rows in their tasks.
    """
    writer = (
        (df if few_values else df.hint("rebalance", *partition_cols))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*partition_cols)
        .format(fmt)
    )
    if fmt == "csv":
        writer = writer.option("header", True).option("escape", '"')
    with session_settings(df.sparkSession, WRITE_SETTINGS):
        writer.save(path)


def read_written(rows: DataFrame, path: str) -> DataFrame:
    """The table at ``path`` with the columns of ``rows``; without any file it has no rows."""
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def best_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], combined: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (NULL lowest), an aggregate with
    map-side partial results, so repeated keys never gather in one task. Columns in ``combined`` come
    from all rows of the key, by the aggregate given for them."""
    combined = combined or {}
    cols = [c for c in df.columns if c not in keys and c not in combined]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)], *[F.col(c) for c in cols])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"), *[x.alias(c) for c, x in combined.items()])
    return best.select(*keys, *[F.col(c) if c in combined else F.col("_best")[c].alias(c) for c in df.columns if c not in keys])


def upsert_latest(spark: SparkSession, updates: DataFrame, path: str, keys: Sequence[str], order: Sequence[str], partition_col: str, combined: Mapping[str, Column] | None = None) -> None:
    """Merge ``updates``, with one row per key, into the table at ``path``, keeping the greatest ``order`` per key.

    Columns in ``combined`` are merged from both sides by the aggregate given for them.

    Only partitions touched by the updates are read and rewritten. The merged rows are
    checkpointed (lineage cut, materialised in the shared checkpoint folder) before the touched
    partitions are overwritten, so the write never reads the files it replaces. Reapplying the
    same updates leaves the table unchanged.
    """
    ensure_checkpoint_dir(spark)
    if not path_exists(spark, path):
        write_partitioned(updates, path, [partition_col])
        return
    existing = read_written(updates, path)
    touched = updates.select(partition_col).distinct()
    current = existing.join(touched, partition_col, "left_semi")
    merged = best_per_key(current.unionByName(updates.select(*existing.columns)), keys, order, combined)
    write_partitioned(merged.checkpoint(eager=True), path, [partition_col])


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10_000, partitions: int = 32) -> None:
    """Append rows to a warehouse table over JDBC in batches, over at most ``partitions`` connections."""
    writer = df.write.format("jdbc").option("numPartitions", partitions).option("url", url).option("dbtable", table).option("batchsize", batch_size).mode("append")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def append_warehouse(df: DataFrame, table: str, url: str | None = None, properties: dict | None = None) -> None:
    """Append rows to a warehouse table: in the database at ``url``, or else in Spark's own warehouse,
    whose folder the driver and all executors share."""
    if url:
        append_jdbc(df, url, table, properties)
        return
    spark = df.sparkSession
    folder = f"{spark.catalog.getDatabase(spark.catalog.currentDatabase()).locationUri}/{table.lower()}"
    # Without a lasting catalog, a new session does not know the tables that earlier ones left in the warehouse.
    if not spark.catalog.tableExists(table) and path_exists(spark, folder):
        spark.catalog.createTable(table, folder, "parquet", df.schema)
    df.write.mode("append").format("parquet").saveAsTable(table)


def local_warehouse_url(spark: SparkSession) -> str:
    """An embedded Derby database in a new folder below the checkpoint folder, visible only to
    this process; for local runs where no warehouse URL is given."""
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("a warehouse URL is needed on a cluster, where each executor would open its own local database")
    path = scratch_path(spark, "warehouse")
    if path.startswith("file:"):
        path = path[5:]
    return f"jdbc:derby:{path};create=true"
