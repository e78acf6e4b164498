"""Parameter search for the hybrid forecast by rolling-origin back-tests."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.operators import forecast, series
from lanewise.session import checkpoint


def _boosting(trees: int, rate: float, depth: int = 5, rows: int = 1) -> tuple[str, str, Callable[[], Estimator]]:
    return "boosting", f"trees={trees}, depth={depth}, rate={rate}, rows_per_leaf={rows}", lambda: GBTRegressor(
        maxIter=trees, maxDepth=depth, stepSize=rate, minInstancesPerNode=rows, seed=42)


def _forest(trees: int, depth: int = 30, rows: int = 1) -> tuple[str, str, Callable[[], Estimator]]:
    name = "unlimited" if depth == 30 else depth  # 30 is the most that MLlib grows
    return "forest", f"trees={trees}, depth={name}, rows_per_leaf={rows}", lambda: RandomForestRegressor(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=rows, featureSubsetStrategy="all", seed=42)


def _linear(ridge: float) -> tuple[str, str, Callable[[], Estimator]]:
    return "linear", f"ridge={ridge}", lambda: LinearRegression(regParam=ridge, elasticNetParam=0.0)


#: (model, settings, maker of the regressor) that are tried.
GRID = [_boosting(50, 0.05, depth=3), _boosting(150, 0.01, rows=5), _boosting(20, 0.1, depth=2),
        _forest(50), _forest(50, depth=4), _forest(100, depth=8, rows=5),
        _linear(0.0), _linear(0.3), _linear(3.0)]


def rolling_folds(weeks: DataFrame, offsets: tuple[int, ...] = (0, 6, 12), test: int = 12, least: int = 26) -> DataFrame:
    """(fold, week_end, y, part): the series once for each fold, which ends ``fold`` weeks before the series does.

    Its last ``test`` weeks have part 'test', the ones before 'train'. A fold with fewer than ``least`` weeks to learn from is left out.
    """
    back = F.row_number().over(Window.orderBy(F.desc("week_end")))  # one series: a row for each week
    x = weeks.select("week_end", "y", back.alias("back")).select("*", F.explode(F.array(*map(F.lit, offsets))).alias("fold"))
    x = x.withColumn("back", F.col("back") - F.col("fold")).filter(F.col("back") > 0)
    x = x.withColumn("part", F.when(F.col("back") <= test, "test").otherwise("train"))
    return x.withColumn("n", F.count_if(F.col("part") == "train").over(Window.partitionBy("fold"))) \
        .filter(F.col("n") >= least).select("fold", "week_end", "y", "part")


def back_test(weeks: DataFrame, grid: list[tuple[str, str, Callable[[], Estimator]]] = GRID, parallelism: int = 8) -> DataFrame:
    """(model, settings, fold, week_end, actual, forecast) of every setting on every fold's test weeks.

    Holt-Winters and the model of its residuals are fitted for each fold on its own earlier weeks; ``parallelism`` models are fitted at a time.
    """
    folds = checkpoint(rolling_folds(weeks))
    base = checkpoint(forecast.holt_winters_table(folds.filter(F.col("part") == "train"), ["fold"]))
    actual = folds.filter(F.col("part") == "test").select("fold", "week_end", F.col("y").alias("actual"))
    tasks = [(r["fold"], *setting) for r in folds.select("fold").distinct().collect() for setting in grid]  # a few folds

    def fit(task: tuple) -> DataFrame:
        fold, model, settings, make = task
        told = forecast.hybrid_forecast(base.filter(F.col("fold") == fold).drop("fold"), model=make)
        return checkpoint(told.select(F.lit(model).alias("model"), F.lit(settings).alias("settings"), F.lit(fold).alias("fold"), "week_end", "forecast"))

    if not tasks:
        return actual.select(F.lit("").alias("model"), F.lit("").alias("settings"), "fold", "week_end", "actual", F.col("actual").alias("forecast"))
    with ThreadPool(parallelism) as pool:
        told = pool.map(inheritable_thread_target(weeks.sparkSession)(fit), tasks, chunksize=1)
    return reduce(DataFrame.unionByName, told).join(actual, ["fold", "week_end"]).select("model", "settings", "fold", "week_end", "actual", "forecast")


def rank(told: DataFrame) -> DataFrame:
    """(model, settings, mae, rmse, mape, rank_no): the errors of each setting, averaged over the folds, best percentage error first."""
    errors = series.forecast_metrics(told, ["model", "settings", "fold"]).groupBy("model", "settings") \
        .agg(*[F.avg(c).alias(c) for c in ("mae", "rmse", "mape")])
    order = Window.orderBy(F.asc_nulls_last("mape"), "model", "settings")  # one row for each setting
    return errors.withColumn("rank_no", F.row_number().over(order))
