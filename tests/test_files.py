import json
import os

import pandas as pd
from stadtlab.operators.cleaning import union_tagged


def _rows(df, cols):
    return sorted(map(str, (tuple(r[c] for c in cols) for r in df.collect())))


def test_union_tagged_fills_missing_columns(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2, "b")], "x int, y string")
    rows = sorted(union_tagged({2020: a, 2021: b}, tag="year").select("x", "y", "year").collect())
    assert [tuple(r) for r in rows] == [(1, None, 2020), (2, "b", 2021)]
