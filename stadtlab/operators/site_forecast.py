"""Forecasts of daily traffic per measuring site: trend, weekday and time of year, by least squares."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stadtlab.operators.regression import least_squares
from stadtlab.operators.traffic import latest_counts, on_the_hour
from stadtlab.session import ensure_checkpoint_dir

YEAR_DAYS = 365.25
LEAST_DAYS = 365
#: Days held out at the end of each series to measure the error.
TEST_DAYS = 28
WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday")
TERMS = ("day_number", *WEEKDAYS, "year_sine", "year_cosine")


def complete_days(parsed: DataFrame) -> DataFrame:
    """Vehicles per site and day (MSID, day, vehicles), for days with a value in all 24 hours."""
    hours = latest_counts(on_the_hour(parsed))
    days = hours.groupBy("MSID", F.to_date("ts").alias("day")).agg(F.sum("vehicles").alias("vehicles"), F.count("vehicles").alias("_n"))
    return days.where("_n = 24").drop("_n")


def with_terms(days: DataFrame) -> DataFrame:
    """Add the model's predictors for each ``day``; Sunday is the weekday without an indicator."""
    number = F.unix_date("day").cast("double")
    turn = number * (2 * math.pi / YEAR_DAYS)
    flags = {name: (F.weekday("day") == i).cast("double") for i, name in enumerate(WEEKDAYS)}
    return days.withColumns({"day_number": number, **flags, "year_sine": F.sin(turn), "year_cosine": F.cos(turn)})


def predicted(coefficients: str) -> Column:
    """The model's value from a map of coefficients by term; NULL without a model."""
    at = F.col(coefficients)
    return sum((at[x] * F.col(x) for x in TERMS), at["intercept"])


def fitted_models(days: DataFrame, least: int = LEAST_DAYS) -> DataFrame:
    """One model per site (MSID, model), where ``least`` days cover all weekdays.

    A weekday that never occurs makes the predictors dependent, which leaves the site without a fit.
    """
    terms = least_squares(days, "vehicles", TERMS, ["MSID"]).where((F.col("n") >= least) & F.col("coefficient").isNotNull())
    return terms.groupBy("MSID").agg(F.map_from_entries(F.collect_list(F.struct("term", "coefficient"))).alias("model"))


def forecast_sites(parsed: DataFrame, horizon: int = 28) -> DataFrame:
    """Daily vehicles of each site for ``horizon`` days after its last complete day.

    ``test_rmse`` is the error on the last ``TEST_DAYS`` complete days of a model that has not seen
    them; ``days`` counts the complete days. What needs a model is NULL where a site has too few days.
    """
    ensure_checkpoint_dir(parsed.sparkSession)
    newest_first = Window.partitionBy("MSID").orderBy(F.desc("day"))
    days = with_terms(complete_days(parsed).withColumn("_held_out", F.row_number().over(newest_first) <= TEST_DAYS)).checkpoint()

    tested = days.where("_held_out").join(fitted_models(days.where("not _held_out")), "MSID")
    error = F.col("vehicles") - predicted("model")
    errors = tested.groupBy("MSID").agg(F.sqrt(F.avg(error * error)).alias("test_rmse"))

    sites = days.groupBy("MSID").agg(F.max("day").alias("_last"), F.count("*").alias("days"))
    ahead = sites.withColumn("day", F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon))))
    known = with_terms(ahead).join(fitted_models(days), "MSID", "left").join(errors, "MSID", "left")
    return known.select("MSID", "day", predicted("model").alias("forecast"), "test_rmse", "days")
