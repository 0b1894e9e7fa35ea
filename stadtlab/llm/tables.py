"""Intermediate tables, and joining linked records into groups."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stadtlab.session import scratch_path


#: Rows that stay together in tables written in place.
LOT = 4096


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return the written table.

    It cuts the lineage, survives lost executors, and gives Spark the true size, so that a join
    with a small table becomes a broadcast join and one with a large table does not.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_place(df: DataFrame, home: str, name: str) -> DataFrame:
    """``df`` written as it is partitioned, with a column ``home`` that numbers lots of ``LOT`` rows.

    The table is bucketed by ``home``, so it can be grouped by that column again and again without
    sending its rows anywhere.
    """
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    buckets = 2 * shuffle_partitions(spark)
    # These ids count rows within a partition, whose number is in the upper bits.
    lots = df.withColumn(home, F.floor(F.monotonically_increasing_id() / LOT))
    lots.write.bucketBy(buckets, home).sortBy(home).option("path", scratch_path(spark, name)).saveAsTable(table)
    written = spark.table(table).select("*")
    # The plan knows the files; only the entry in the catalog goes.
    spark.sql(f"DROP TABLE {table}")
    return written


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def linked_groups(links: DataFrame) -> DataFrame:
    """Connected components: ``links`` (a, b) of any orderable type to (id, root), root the smallest id of the group.

    Each round takes the smallest root among the neighbours and then the root of that root, so
    chains shorten quickly. Rounds end when no root changes. Only linked ids are returned; links
    with a null end are ignored.
    """
    # One pass gives both directions: read twice, links that depend on row order could differ.
    ends = links.where("a < b or a > b")
    both = saved(ends.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))).distinct(), "links")
    roots = saved(both.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("root")), "roots")
    while True:
        near = both.join(roots.select(F.col("id").alias("b"), "root"), "b").groupBy(F.col("a").alias("id")).agg(F.min("root").alias("near"))
        hooked = roots.join(near, "id").select("id", F.col("root").alias("was"), F.least("root", "near").alias("root"))
        hooked = saved(hooked, "hooked")
        above = hooked.select(F.col("id").alias("root"), F.col("root").alias("above"))
        moved = saved(hooked.join(above, "root", "left").select("id", F.coalesce("above", "root").alias("root"), "was"), "roots")
        roots = moved.select("id", "root")
        if moved.where("root <> was").isEmpty():
            return roots
