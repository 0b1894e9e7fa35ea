"""Access to the landed source tables: one Parquet data set per table below a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = (
    "traffic_counts",
    "weather_readings",
    "weather_stations",
    "aq_documents",
    "aq_hourly_raw",
    "aq_locations",
    "fleet_indicators",
    "catalog_packages",
    "feed_sources",
    "policy_events",
)

RAW_TABLES_WITH_REPEATS = ("traffic_counts", "weather_readings", "aq_hourly_raw", "aq_documents", "fleet_indicators")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table. Column pruning and filters reach the Parquet scan through Catalyst."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a file stream: every new file below the folder is a new delivery.

    A landed table may be one file or a folder of files; both are matched by name below ``data_dir``.
    """
    schema = read_table(spark, data_dir, name).schema
    path = table_path(data_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    is_dir = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()
    if is_dir:
        return read_landing_stream(spark, path, schema, max_files_per_trigger)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(data_dir)


def read_landing_stream(spark: SparkSession, landing_dir: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file that lands in ``landing_dir`` (a folder of deliveries)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)
