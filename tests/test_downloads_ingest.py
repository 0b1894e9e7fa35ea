import os

import pytest
from stadtlab.sources import manifest as mf


def test_month_windows_clip_to_range(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    locs = spark.createDataFrame(
        [("A", 47.0, 8.0, dt.date(2024, 1, 1), dt.date(2024, 3, 10)), ("B", 1.0, 2.0, dt.date(2024, 5, 2), dt.date(2024, 5, 1))],
        "location_id string, latitude double, longitude double, first_day date, last_day date",
    ).withColumn("t", F.lit("u?{lat},{lon},{start},{end}"))
    rows = mf.month_windows(locs, "t", dt.date(2024, 12, 31)).orderBy("month").collect()
    assert [(r.month, str(r.window_start), str(r.window_end)) for r in rows] == [
        ("2024-01", "2024-01-01", "2024-01-31"),
        ("2024-02", "2024-02-01", "2024-02-29"),
        ("2024-03", "2024-03-01", "2024-03-10"),
    ]
    assert rows[0].url == "u?47.00,8.00,2024-01-01,2024-01-31" and rows[0].target == "A/2024-01.json"
