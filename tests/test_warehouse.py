"""Appending to the tables of Spark's own warehouse."""

import uuid

import pytest
from stadtlab.plans.weather import weather_ingest
from stadtlab.sources.sinks import append_warehouse


@pytest.fixture()
def table(spark):
    name = f"Loaded_{uuid.uuid4().hex}"
    yield name
    spark.sql(f"DROP TABLE IF EXISTS {name}")


@pytest.mark.parametrize("load", [weather_ingest])
def test_loads_append_their_rows_where_no_database_is_named(spark, data_root, table, load):
    for times in (1, 2):
        rows = load(spark, f"{data_root}/sf0.001", warehouse_table=table)
        stored = spark.table(table)
        assert stored.columns == rows.columns and stored.count() == times * rows.count() > 0
    assert rows.exceptAll(stored).isEmpty()


def test_a_table_left_by_an_earlier_session_is_kept(spark, table):
    folder = f"{spark.catalog.getDatabase('default').locationUri}/{table.lower()}"
    spark.range(3).selectExpr("id", "'a' as name").write.parquet(folder)
    append_warehouse(spark.range(3, 5).selectExpr("'b' as name", "id"), table)
    assert sorted(map(tuple, spark.table(table).select("id", "name").collect())) == [(0, "a"), (1, "a"), (2, "a"), (3, "b"), (4, "b")]
