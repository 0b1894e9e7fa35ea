"""Loads that write and profile many rows."""

import os

import pytest
from pyspark.sql import functions as F
from stadtlab.sources.sinks import WRITE_SETTINGS, session_settings, write_partitioned


def test_settings_of_a_write_end_with_it(spark, tmp_dir):
    own = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "48m", "spark.sql.maxConcurrentOutputFileWriters": "0"}
    with session_settings(spark, own):
        with pytest.raises(ValueError), session_settings(spark, WRITE_SETTINGS):
            assert {name: spark.conf.get(name) for name in own} == WRITE_SETTINGS
            raise ValueError
        write_partitioned(spark.range(9).withColumn("part", F.col("id") % 3), os.path.join(tmp_dir, "out"), ["part"])
        assert {name: spark.conf.get(name) for name in own} == own


@pytest.mark.parametrize("few_values", [False, True])
def test_writes_replace_only_their_partitions(spark, tmp_dir, few_values):
    path = os.path.join(tmp_dir, "out")
    rows = spark.range(200).withColumn("part", F.col("id") % 50)
    write_partitioned(rows, path, ["part"], few_values=few_values)
    write_partitioned(rows.where("id = 7"), path, ["part"], few_values=few_values)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [i for i in range(200) if i % 50 != 7 or i == 7]
