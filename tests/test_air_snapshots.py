"""Monthly air documents of two locations in awkward orders; all documents are made up for the tests."""

import datetime as dt
import json

import pytest

from stadtlab.operators.air_documents import check_documents, flatten_documents, validate_json
from stadtlab.operators.cleaning import AIR_MEASURES, AIR_META
from stadtlab.streaming.air_snapshots import air_snapshot_stream

SCHEMA = "file_name string, location_id string, fetched_at timestamp, content string"


def document(hours: int, value: float) -> str:
    hourly = {"time": [f"2024-12-01T{h:02d}:00" for h in range(hours)]} | {m: [value] * hours for m in AIR_MEASURES}
    return json.dumps({name: "x" if kind == "string" else 1 for name, kind in AIR_META} | {"hourly_units": {}, "hourly": hourly})


def landed(location: str, day: int, content: str) -> tuple:
    return f"{location}/2024-12.json", location, dt.datetime(2024, 12, day), content


def rows(df) -> list[tuple]:
    return sorted((r["location_id"], r["time"].hour, r["pm10"]) for r in df.collect())


def test_json_must_be_one_whole_value(spark):
    texts = ['{"a":1}', '{"a":1} xyz', '{"a":1}{"a":2}', '{"a":1},{"a":2}', "{'a':1}", '{"a":1,"a":2}', "3", "", None]
    docs = spark.createDataFrame([(str(i), "7", dt.datetime(2024, 1, 1), t) for i, t in enumerate(texts)], SCHEMA)
    valid = {int(r["file_name"]): r["valid"] for r in validate_json(docs).collect()}
    assert [valid[i] for i in range(len(texts))] == [True, False, False, False, False, True, True, False, False]
    good = document(1, 1.0)
    docs = spark.createDataFrame([landed("7", 1, good), landed("8", 1, good + " xyz"), landed("9", 1, good.replace('"', "'"))], SCHEMA)
    assert rows(flatten_documents(check_documents(docs))) == [("7", 0, 1.0)]
    plan = flatten_documents(check_documents(docs))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_stream_never_returns_to_an_older_snapshot(spark, tmp_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_dir}/aq_documents.parquet")
    batches = [[landed("007", 9, document(2, 9.0)), landed("b", 3, document(1, 3.0))], [landed("b", 4, document(0, 4.0))], [landed("007", 5, document(3, 5.0))]]
    for batch in batches:
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/landing")
        table = air_snapshot_stream(spark, tmp_dir, state_dir=f"{tmp_dir}/state", landing_dir=f"{tmp_dir}/landing")
        expected = [("007", 0, 9.0), ("007", 1, 9.0)] + ([("b", 0, 3.0)] if batch is batches[0] else [])
        assert rows(table) == expected
