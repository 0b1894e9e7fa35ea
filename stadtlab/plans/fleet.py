"""Vehicle-fleet jobs: shares with events, yearly change, holdout models, forecasts, fleet table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stadtlab.functions import first_word_label
from stadtlab.operators import fleet as ops
from stadtlab.operators.timeseries import forward_mean, rolling_mean_partial
from stadtlab.operators.traffic import yoy_change
from stadtlab.sources.sinks import output_path, read_written, write_partitioned
from stadtlab.sources.tables import read_table

FORECAST_UNTIL = 2030
SPLIT_FRACTION = 0.2
SPLIT_SEED = 42


def _indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fleet_indicators")


def fuel_share_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly stock and new-registration fuel shares per region, each with its year's events."""
    shares = ops.with_fuel_kind(_indicators(spark, data_dir)).select(
        "BFS_NR", F.col("INDIKATOR_JAHR").alias("year"), "fuel", "kind", F.col("INDIKATOR_VALUE").alias("share")
    )
    out = ops.annotate_events(shares, read_table(spark, data_dir, "policy_events"))
    return out.select(F.col("BFS_NR").cast("bigint"), F.col("year").cast("int"), "fuel", "kind", "share", "events")


FUEL_SHARE_EVENTS_SQL = r"""
WITH s AS (
  SELECT BFS_NR, INDIKATOR_JAHR AS year, regexp_extract(source_file, '^(benzin|diesel|hybrid|elektro|other)(_neu)?\.csv$', 1) AS fuel,
         CASE WHEN regexp_extract(source_file, '^(benzin|diesel|hybrid|elektro|other)(_neu)?\.csv$', 2) = '_neu' THEN 'new' ELSE 'stock' END AS kind,
         INDIKATOR_VALUE AS share
  FROM fleet_indicators WHERE regexp_matches(source_file, '^(benzin|diesel|hybrid|elektro|other)(_neu)?\.csv$')),
e AS (SELECT year(event_date) AS year, list(label ORDER BY event_date, label) AS events FROM policy_events GROUP BY 1)
SELECT BFS_NR, CAST(s.year AS INTEGER) AS year, fuel, kind, share, COALESCE(e.events, []) AS events FROM s LEFT JOIN e ON s.year = e.year
"""


def fleet_size_yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cars per region and year with the change from the region's previous year, in percent."""
    totals = ops.yearly_totals(_indicators(spark, data_dir), null_as_zero=True)
    return yoy_change(totals, ["BFS_NR"], "year", "total").select(F.col("BFS_NR").cast("bigint"), F.col("year").cast("int"), "total", "change_pct")


FLEET_SIZE_YOY_CHANGE_SQL = """
SELECT BFS_NR, CAST(year AS INTEGER) AS year, total,
       100 * (total / NULLIF(lag(total) OVER (PARTITION BY BFS_NR ORDER BY year), 0) - 1) AS change_pct
FROM (SELECT BFS_NR, INDIKATOR_JAHR AS year, SUM(COALESCE(INDIKATOR_VALUE, 0)) AS total
      FROM fleet_indicators WHERE source_file = 'car_count.csv' GROUP BY 1, 2)
"""


def _car_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.yearly_totals(_indicators(spark, data_dir), null_as_zero=False)


def _split_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = _car_totals(spark, data_dir)
    split = ops.holdout_split(totals, ["BFS_NR"], "year", SPLIT_FRACTION, SPLIT_SEED)
    return totals.join(split, ["BFS_NR", "year"])


def fleet_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of each region's years into training and test years."""
    split = ops.holdout_split(_car_totals(spark, data_dir), ["BFS_NR"], "year", SPLIT_FRACTION, SPLIT_SEED)
    return split.select(F.col("BFS_NR").cast("bigint"), F.col("year").cast("int"), "is_test")


_CAR_TOTALS_SQL = """
SELECT BFS_NR, INDIKATOR_JAHR AS year, SUM(INDIKATOR_VALUE) AS total FROM fleet_indicators
WHERE source_file = 'car_count.csv' GROUP BY 1, 2 HAVING COUNT(INDIKATOR_VALUE) > 0
"""
FLEET_HOLDOUT_SPLIT_SQL = f"""
SELECT BFS_NR, CAST(year AS INTEGER) AS year,
       row_number() OVER (PARTITION BY BFS_NR ORDER BY md5('42:' || CAST(year AS VARCHAR)), year) - 1
         < ceil(0.2 * COUNT(*) OVER (PARTITION BY BFS_NR)) AS is_test
FROM ({_CAR_TOTALS_SQL})
"""


def _new_share_points(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ops.with_fuel_kind(_indicators(spark, data_dir)).filter((F.col("kind") == "new") & F.col("INDIKATOR_VALUE").isNotNull())
    points = rows.select("BFS_NR", "fuel", F.col("INDIKATOR_JAHR").alias("year"), F.col("INDIKATOR_VALUE").alias("y"))
    split = ops.holdout_split(points, ["BFS_NR", "fuel"], "year", SPLIT_FRACTION, SPLIT_SEED)
    return points.join(split, ["BFS_NR", "fuel", "year"])


def _share_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    points = _new_share_points(spark, data_dir)
    counts = points.groupBy("BFS_NR", "fuel").agg(
        F.count_if(~F.col("is_test")).alias("n_train"), F.count_if(F.col("is_test")).alias("n_test")
    )
    lines = ops.fit_line(points.filter(~F.col("is_test")), ["BFS_NR", "fuel"], "year", "y")
    test = points.filter(F.col("is_test")).join(lines, ["BFS_NR", "fuel"])
    mae, rmse = ops.errors(F.col("intercept") + F.col("slope") * F.col("year"), F.col("y"))
    metrics = test.groupBy("BFS_NR", "fuel").agg(mae.alias("mae"), rmse.alias("rmse"))
    return counts.join(lines, ["BFS_NR", "fuel"], "left").join(metrics, ["BFS_NR", "fuel"], "left")


def fuel_share_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line per region and fuel through the training years' new-registration shares, with test error."""
    out = _share_lines(spark, data_dir)
    return out.select(F.col("BFS_NR").cast("bigint"), "fuel", "n_train", "n_test", "slope", "intercept", "mae", "rmse")


def _quadratic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    points = _split_totals(spark, data_dir)
    counts = points.groupBy("BFS_NR").agg(F.count_if(~F.col("is_test")).alias("n_train"), F.count_if(F.col("is_test")).alias("n_test"))
    fit = ops.fit_quadratic(points.filter(~F.col("is_test")), ["BFS_NR"], "year", "total").drop("n_points")
    test = points.filter(F.col("is_test")).join(fit, ["BFS_NR"]).filter(F.col("c0").isNotNull())
    mae, rmse = ops.errors(ops.quadratic(F.col("year").cast("double")), F.col("total"))
    metrics = test.groupBy("BFS_NR").agg(mae.alias("mae"), rmse.alias("rmse"))
    return counts.join(fit, ["BFS_NR"], "left").join(metrics, ["BFS_NR"], "left")


def fleet_total_quadratic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quadratic in the year through each region's training-year car counts, with test error."""
    out = _quadratic_models(spark, data_dir)
    return out.select(F.col("BFS_NR").cast("bigint"), "n_train", "n_test", "c0", "c1", "c2", "mae", "rmse")


def fleet_total_cross_validation(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five-fold cross-validation of the quadratic car-count model on each region's training years."""
    train = _split_totals(spark, data_dir).filter(~F.col("is_test"))

    m = F.count(F.lit(1)).over(Window.partitionBy("BFS_NR"))
    pos = F.row_number().over(Window.partitionBy("BFS_NR").orderBy(ops.split_order(SPLIT_SEED, "year"), "year")) - 1
    folded = train.withColumn("_train_n", m).withColumn("_pos", pos).filter(F.col("_train_n") >= k)
    folded = folded.withColumn("fold_of_row", ops.fold_of(F.col("_pos"), F.col("_train_n"), k)).drop("_train_n", "_pos")
    runs = folded.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
    fit = ops.fit_quadratic(runs.filter(F.col("fold") != F.col("fold_of_row")), ["BFS_NR", "fold"], "year", "total").drop("n_points")
    held = runs.filter(F.col("fold") == F.col("fold_of_row")).join(fit, ["BFS_NR", "fold"], "left")
    _, rmse = ops.errors(ops.quadratic(F.col("year").cast("double")), F.col("total"))
    per_fold = held.groupBy("BFS_NR", "fold").agg(F.count(F.lit(1)).cast("int").alias("fold_size"), rmse.alias("rmse"))
    mean = per_fold.groupBy("BFS_NR").agg(F.avg("rmse").alias("mean_rmse"))
    return per_fold.join(mean, "BFS_NR").select(F.col("BFS_NR").cast("bigint"), F.col("fold").cast("int"), "fold_size", "rmse", "mean_rmse")


def fleet_total_fitted_curve(spark: SparkSession, data_dir: str, points: int = 500) -> DataFrame:
    """Each region's quadratic evaluated at evenly spaced years across its observed range."""
    models = _quadratic_models(spark, data_dir).filter(F.col("c0").isNotNull()).select("BFS_NR", "c0", "c1", "c2")
    span = _car_totals(spark, data_dir).groupBy("BFS_NR").agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    grid = models.join(span, "BFS_NR").select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    grid = grid.withColumn("x", x.cast("double"))
    return grid.select(F.col("BFS_NR").cast("bigint"), F.col("point").cast("int"), "x", ops.quadratic(F.col("x")).alias("y"))


def fuel_share_forecast(spark: SparkSession, data_dir: str, until: int = FORECAST_UNTIL) -> DataFrame:
    """Each region's new-registration share per fuel forecast to ``until``: line, two-year smoothing,
    then clipping to 0..100."""
    lines = _share_lines(spark, data_dir).filter(F.col("slope").isNotNull()).select("BFS_NR", "fuel", "slope", "intercept")
    new_rows = ops.with_fuel_kind(_indicators(spark, data_dir)).filter(F.col("kind") == "new")
    last = new_rows.groupBy("BFS_NR").agg(F.max("INDIKATOR_JAHR").alias("last"))
    years = lines.join(last, "BFS_NR").select("BFS_NR", "fuel", "slope", "intercept", F.explode(ops.forecast_years(F.col("last"), until)).alias("year"))
    raw = years.withColumn("raw_prediction", F.col("intercept") + F.col("slope") * F.col("year"))
    smooth = rolling_mean_partial(raw, ["BFS_NR", "fuel"], "year", "raw_prediction", 2, "_smoothed")
    clipped = F.least(F.greatest(F.col("_smoothed"), F.lit(0.0)), F.lit(100.0))
    return smooth.select(
        F.col("BFS_NR").cast("bigint"), "fuel", F.col("year").cast("int"), "raw_prediction", F.when(F.col("_smoothed").isNotNull(), clipped).alias("forecast")
    )


def fuel_share_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart lines of each region's new-registration shares, labelled by fuel: actual values and the forecast."""

    def line(kind: str) -> Column:
        return F.concat_ws(" ", first_word_label("fuel"), F.lit(kind)).alias("label")

    new_rows = ops.with_fuel_kind(_indicators(spark, data_dir)).where("kind = 'new'")
    actual = new_rows.select("BFS_NR", line("Actual"), F.col("INDIKATOR_JAHR").alias("year"), F.col("INDIKATOR_VALUE").alias("share"))
    forecast = fuel_share_forecast(spark, data_dir)
    return actual.union(forecast.select("BFS_NR", line("Predicted"), "year", F.col("forecast").alias("share")))


def fleet_total_forecast(spark: SparkSession, data_dir: str, until: int = FORECAST_UNTIL) -> DataFrame:
    """Each region's car count forecast to ``until`` with its quadratic, unclipped, and a three-year
    forward mean for charts."""
    models = _quadratic_models(spark, data_dir).filter(F.col("c0").isNotNull()).select("BFS_NR", "c0", "c1", "c2")
    last = _car_totals(spark, data_dir).groupBy("BFS_NR").agg(F.max("year").alias("last"))
    years = models.join(last, "BFS_NR").select("*", F.explode(ops.forecast_years(F.col("last"), until)).alias("year"))
    pred = years.withColumn("prediction", ops.quadratic(F.col("year").cast("double")))
    smooth = forward_mean(pred, ["BFS_NR"], "year", "prediction", 3, "smoothed")
    return smooth.select(F.col("BFS_NR").cast("bigint"), F.col("year").cast("int"), "prediction", "smoothed")


def fleet_table_build(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Build and write the yearly fleet table (shares, counts, total), partitioned by year so a
    rebuild replaces the years it produces; returns the written table."""
    return write_fleet_table(_indicators(spark, data_dir), output)


def write_fleet_table(indicators: DataFrame, output: str | None = None) -> DataFrame:
    """Write the fleet table of the stacked indicator files; returns the written table."""
    spark = indicators.sparkSession
    path = output_path(spark, output, "fleet_table")
    table = ops.build_fleet_table(indicators).withColumn("_year", F.coalesce(F.col("INDIKATOR_JAHR"), F.lit(-1)))
    write_partitioned(table, path, ["_year"])
    return read_written(table, path).drop("_year")


def _pair_sql(fuel: str) -> str:
    keys = ["BFS_NR", "GEBIET_NAME", "INDIKATOR_JAHR", "THEMA_NAME", "SET_NAME"]
    on = " AND ".join(f"s.{k} IS NOT DISTINCT FROM n.{k}" for k in keys)
    return (
        f"SELECT s.BFS_NR, s.GEBIET_NAME, s.INDIKATOR_JAHR, s.INDIKATOR_VALUE AS {fuel}_pct, n.INDIKATOR_VALUE AS {fuel}_new_pct "
        f"FROM (SELECT * FROM fleet_indicators WHERE source_file = '{fuel}.csv') s "
        f"JOIN (SELECT * FROM fleet_indicators WHERE source_file = '{fuel}_neu.csv') n ON {on}"
    )


def _fleet_table_sql() -> str:
    keys = ["BFS_NR", "GEBIET_NAME", "INDIKATOR_JAHR"]
    sql = f"SELECT * FROM ({_pair_sql(ops.FUELS[0])})"
    for fuel in ops.FUELS[1:] + ("total",):
        right = _pair_sql(fuel) if fuel != "total" else (
            "SELECT BFS_NR, GEBIET_NAME, INDIKATOR_JAHR, INDIKATOR_VALUE FROM fleet_indicators WHERE source_file = 'car_count.csv'"
        )
        on = " AND ".join(f"l.{k} IS NOT DISTINCT FROM r.{k}" for k in keys)
        sql = (
            f"SELECT {', '.join(f'COALESCE(l.{k}, r.{k}) AS {k}' for k in keys)}, "
            f"l.* EXCLUDE ({', '.join(keys)}), r.* EXCLUDE ({', '.join(keys)}) FROM ({sql}) l FULL JOIN ({right}) r ON {on}"
        )
    cols = []
    for fuel in ops.FUELS:
        cols += [f"INDIKATOR_VALUE * {fuel}_pct / 100 AS {fuel}", f"{fuel}_pct", f"INDIKATOR_VALUE * {fuel}_new_pct / 100 AS {fuel}_new", f"{fuel}_new_pct"]
    return f"SELECT BFS_NR, GEBIET_NAME, CAST(INDIKATOR_JAHR AS INTEGER) AS INDIKATOR_JAHR, {', '.join(cols)}, INDIKATOR_VALUE FROM ({sql})"


FLEET_TABLE_BUILD_SQL = _fleet_table_sql()


def fleet_indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which regions and years lack an indicator file or carry it more than once."""
    return ops.indicator_coverage(_indicators(spark, data_dir))


FLEET_INDICATOR_COVERAGE_SQL = """
WITH c AS (SELECT BFS_NR, INDIKATOR_JAHR, source_file, COUNT(*) AS rows, COUNT(*) FILTER (WHERE INDIKATOR_VALUE IS NULL) AS null_values,
                  COUNT(DISTINCT GEBIET_NAME) AS names FROM fleet_indicators GROUP BY 1, 2, 3),
g AS (SELECT p.BFS_NR, p.INDIKATOR_JAHR, f.source_file FROM (SELECT DISTINCT BFS_NR, INDIKATOR_JAHR FROM fleet_indicators) p,
      (SELECT DISTINCT source_file FROM fleet_indicators) f)
SELECT g.BFS_NR, CAST(g.INDIKATOR_JAHR AS INTEGER), g.source_file, COALESCE(rows, 0), COALESCE(null_values, 0), COALESCE(names, 0)
FROM g LEFT JOIN c ON g.BFS_NR = c.BFS_NR AND g.INDIKATOR_JAHR = c.INDIKATOR_JAHR AND g.source_file = c.source_file
"""

# Line fits and their test error, for the trend-fit job.
FUEL_SHARE_TREND_FIT_SQL = r"""
WITH p AS (SELECT BFS_NR, regexp_extract(source_file, '^(benzin|diesel|hybrid|elektro|other)_neu\.csv$', 1) AS fuel,
                  INDIKATOR_JAHR AS year, INDIKATOR_VALUE AS y
           FROM fleet_indicators WHERE regexp_matches(source_file, '^(benzin|diesel|hybrid|elektro|other)_neu\.csv$') AND INDIKATOR_VALUE IS NOT NULL),
s AS (SELECT BFS_NR, fuel, year, row_number() OVER (PARTITION BY BFS_NR, fuel ORDER BY md5('42:' || CAST(year AS VARCHAR)), year) - 1
             < ceil(0.2 * COUNT(*) OVER (PARTITION BY BFS_NR, fuel)) AS is_test FROM (SELECT DISTINCT BFS_NR, fuel, year FROM p)),
j AS (SELECT p.*, s.is_test FROM p JOIN s USING (BFS_NR, fuel, year)),
f AS (SELECT BFS_NR, fuel, COUNT(*) FILTER (WHERE NOT is_test) AS n_train, COUNT(*) FILTER (WHERE is_test) AS n_test,
             CASE WHEN COUNT(DISTINCT year) FILTER (WHERE NOT is_test) >= 2 THEN regr_slope(y, year) FILTER (WHERE NOT is_test) END AS slope,
             CASE WHEN COUNT(DISTINCT year) FILTER (WHERE NOT is_test) >= 2 THEN regr_intercept(y, year) FILTER (WHERE NOT is_test) END AS intercept
      FROM j GROUP BY 1, 2)
SELECT f.BFS_NR, f.fuel, n_train, n_test, slope, intercept,
       AVG(abs(intercept + slope * year - y)) FILTER (WHERE is_test) AS mae,
       sqrt(AVG((intercept + slope * year - y) ^ 2) FILTER (WHERE is_test)) AS rmse
FROM f JOIN j USING (BFS_NR, fuel) GROUP BY ALL
"""

FUEL_SHARE_FORECAST_SQL = f"""
WITH f AS ({FUEL_SHARE_TREND_FIT_SQL}),
l AS (SELECT BFS_NR, MAX(INDIKATOR_JAHR) AS last FROM fleet_indicators WHERE regexp_matches(source_file, '_neu\\.csv$') GROUP BY 1),
y AS (SELECT f.BFS_NR, fuel, slope, intercept, CAST(unnest(range(last + 1, 2031)) AS INTEGER) AS year FROM f JOIN l USING (BFS_NR)
      WHERE slope IS NOT NULL AND last < 2030),
r AS (SELECT *, intercept + slope * year AS raw_prediction FROM y)
SELECT BFS_NR, fuel, year, raw_prediction,
       least(greatest(AVG(raw_prediction) OVER (PARTITION BY BFS_NR, fuel ORDER BY year ROWS BETWEEN 1 PRECEDING AND CURRENT ROW), 0), 100) AS forecast
FROM r
"""

FUEL_SHARE_CHART_SQL = f"""
WITH a AS (SELECT *, regexp_extract(source_file, '^(benzin|elektro|diesel|hybrid|other)_neu\\.csv$', 1) AS fuel FROM fleet_indicators),
l AS (SELECT BFS_NR, fuel, 'Actual' AS kind, INDIKATOR_JAHR AS year, INDIKATOR_VALUE AS share FROM a WHERE fuel <> ''
      UNION ALL SELECT BFS_NR, fuel, 'Predicted', year, forecast FROM ({FUEL_SHARE_FORECAST_SQL}))
SELECT BFS_NR, upper(fuel[1]) || fuel[2:] || ' ' || kind AS label, year, share FROM l
"""
