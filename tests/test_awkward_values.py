"""Awkward cells that a landed file may hold; all values are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from stadtlab.functions import exact_rounded_mean, exact_rounded_sum, hour_label
from stadtlab.functions.timecols import parse_hour_stamp, wall_clock
from stadtlab.operators.cleaning import weather_time_prefilter


def test_short_stamps_stay_in_their_period(spark):
    rows = spark.createDataFrame([("2024",), ("2024-12",), ("2024-12-31T10:00+0100",), ("2023-12-31",), ("n/a",)], "Datum string")
    for start, end, expected in ((dt.date(2024, 12, 1), dt.date(2025, 1, 1), {"2024-12", "2024-12-31T10:00+0100"}), (dt.date(2024, 1, 1), dt.date(2024, 1, 2), {"2024"})):
        t = wall_clock("Datum")
        kept = rows.filter(weather_time_prefilter(start, end)).filter((F.to_date(t) >= F.lit(start)) & (F.to_date(t) < F.lit(end)))
        assert {r[0] for r in kept.collect()} == expected


def test_rounded_figures_keep_every_value(spark):
    rows = spark.createDataFrame([("large", 1e19), ("large", 1.0), ("fine", 0.0049999999), ("tie", 0.01), ("tie", 0.0), ("none", None)], "g string, v double")
    got = {r["g"]: (r["m"], r["s"]) for r in rows.groupBy("g").agg(exact_rounded_mean("v").alias("m"), exact_rounded_sum("v").alias("s")).collect()}
    assert got == {"large": (5e18, 1e19), "fine": (0.0, 0.0), "tie": (0.01, 0.01), "none": (None, None)}


def test_stamp_with_a_line_break_is_no_stamp(spark):
    rows = spark.createDataFrame([("2024-03-31T02:00:00",), ("2024-03-31T02:00:00\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_hour_stamp("t")).collect()] == [False, True]


def test_hour_label_ignores_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Zurich")
    try:
        row = spark.range(1).select(hour_label(F.lit("2024-03-31 02:00:00").cast("timestamp_ntz"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row[0] == "02:00"
