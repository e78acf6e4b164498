"""Diagnostics and forecasting jobs on the weekly demand series (national or per state)."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.functions import tsmath
from lanewise.operators import diagnostics as D
from lanewise.operators import forecast as FC
from lanewise.operators import fusion, risk, tuning
from lanewise.operators import series as S
from lanewise.plans.etl import master_rows
from lanewise.plans.series import weekly_y
from lanewise.session import checkpoint, work_dir
from lanewise.sources import files
from lanewise.sources.tables import read_table

FIXED_PARAMS = (0.3, 0.1, 0.1)


def pacf(spark: SparkSession, data_dir: str, nlags: int = 26) -> DataFrame:
    return D.pacf(weekly_y(spark, data_dir), nlags=nlags)


def adf_test(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return files.save_report(D.adf_test(weekly_y(spark, data_dir)), "adf", out_dir)


def holt_winters_fixed(spark: SparkSession, data_dir: str, alpha: float = FIXED_PARAMS[0],
                       beta: float = FIXED_PARAMS[1], gamma: float = FIXED_PARAMS[2]) -> DataFrame:
    t = FC.holt_winters_table(weekly_y(spark, data_dir), params=(alpha, beta, gamma), fallback="none")
    return t.select("week_end", "kind", "value")


def holt_winters(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.hw_forecasts(FC.holt_winters_table(weekly_y(spark, data_dir)))


def hw_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.hw_residuals(FC.holt_winters_table(weekly_y(spark, data_dir)))


def state_holt_winters(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = ["customer_state"]
    return FC.hw_forecasts(FC.holt_winters_table(weekly_y(spark, data_dir, keys), keys), keys)


def hybrid_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """History of the weekly series plus 12 forecast weeks of Holt-Winters + boosted residual trees."""
    return files.save_report(history_and_forecast(weekly_y(spark, data_dir)), "forecast", out_dir)


def history_and_forecast(y: DataFrame) -> DataFrame:
    """(date, order_count, type): the weeks of ``y`` (week_end, y) and the 12 after them."""
    hw = checkpoint(FC.holt_winters_table(y))
    fc = FC.hybrid_forecast(hw, model="hybrid_gbt")
    hist = y.select(F.col("week_end").alias("date"), F.col("y").alias("order_count"), F.lit("History").alias("type"))
    return hist.unionByName(fc.select(F.col("week_end").alias("date"), F.col("forecast").alias("order_count"),
                                      F.lit("Forecast").alias("type")))


def hybrid_state_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """12 forecast weeks for every customer state, with the errors of the same method on the state's last 12 weeks.

    All states share one tree ensemble for the forecast and one for the back-test, which never sees a test week. Both tables are saved:
    ``state_forecast`` and ``state_backtest`` (actual and forecast of every test week). A state without a week before its test
    weeks has no errors.
    """
    keys = ["customer_state"]
    y = checkpoint(weekly_y(spark, data_dir, keys))
    split = S.chrono_split(y, keys)
    ahead = FC.hybrid_forecast(checkpoint(FC.holt_winters_table(y, keys)), keys)
    train = split.filter(F.col("split") == "train").select(*keys, "week_end", "y")
    back = FC.hybrid_forecast(checkpoint(FC.holt_winters_table(train, keys)), keys).select(*keys, "week_end", "forecast")
    test = split.filter(F.col("split") == "test").select(*keys, "week_end", F.col("y").alias("actual"))
    back = files.save_report(test.join(back, [*keys, "week_end"]), "state_backtest", out_dir)
    errors = S.forecast_metrics(back, keys).select(*keys, "mae", "rmse", "mape")
    out = ahead.join(errors, keys, "left").select(*keys, "week_end", F.col("base").alias("base_forecast"), "forecast", "mae", "rmse", "mape")
    return files.save_report(out, "state_forecast", out_dir)


def _train_split(spark, data_dir, keys=()):
    split = checkpoint(S.chrono_split(weekly_y(spark, data_dir, keys), list(keys)))  # one row a week, read several times
    return split, split.filter(F.col("split") == "train").select(*keys, "week_end", "y")


def _hybrid_on_train(spark, data_dir, model):
    _, train = _train_split(spark, data_dir)
    hw = checkpoint(FC.holt_winters_table(train))
    return FC.hybrid_forecast(hw, model=model).select("week_end", "forecast")


def hybrid_rf(spark: SparkSession, data_dir: str) -> DataFrame:
    return _hybrid_on_train(spark, data_dir, "hybrid_rf")


def hybrid_gbt_slow(spark: SparkSession, data_dir: str) -> DataFrame:
    return _hybrid_on_train(spark, data_dir, "hybrid_gbt_slow")


def sarima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal ARIMA fitted on the train weeks, forecasting the 12 test weeks (mean on failure)."""
    _, train = _train_split(spark, data_dir)
    return FC.sarima_forecast(train)


def window_ar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stationarity-gated, 0..1-scaled window autoregression fitted on train, 12 test weeks forecast."""
    split, train = _train_split(spark, data_dir)
    adf0 = D.adf_test(train, orders=(0,)).select("is_stationary")
    return FC.window_ar_forecast(split, adf0)


def window_multivariate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multivariate window model over the weekly feature panel, 12 test weeks forecast in order counts."""
    m = master_rows(spark, data_dir, customers=False)
    counts = S.gap_fill(S.weekly_counts(m), [], {"order_count": 0})
    panel = checkpoint(S.multivariate_panel(S.weekly_business(m), counts))
    feats = [*S.BUSINESS_COLUMNS, "order_count", "black_friday_peak"]
    # raw order count of the last week before the 12 test weeks (one number)
    t0 = panel.select(F.col("week_end")).orderBy(F.desc("week_end")).limit(12).agg(F.min("week_end")).first()[0]
    last = counts.filter(F.col("week_end") == F.date_sub(F.lit(t0), 7)).select("order_count").first()
    return FC.window_multivariate_forecast(panel, float(last[0]) if last else 0.0, feats)


def state_multivariate_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """12 forecast weeks for every customer state from its weekly business features, with the errors of the same method on its last 12 weeks.

    ``naive_mae`` is the error of repeating the last week before them. A state with 12 weeks or fewer has no errors. Both tables are saved:
    ``state_forecast`` and ``state_backtest`` (actual and forecast of every test week).
    """
    keys = ["customer_state"]
    rows = master_rows(spark, data_dir).filter(F.col("customer_state").isNotNull())
    weeks = S.weekly_series(rows, keys).join(fusion.weekly_activity(rows, keys=("customer_state",)), [*keys, "week_end"], "left").fillna(0)
    split = checkpoint(S.chrono_split(weeks, keys))
    train, test = (split.filter(F.col("split") == part) for part in ("train", "test"))
    back = FC.feature_forecast(train, keys, S.BUSINESS_COLUMNS)
    last = train.groupBy(*keys).agg(F.max_by("order_count", "week_end").alias("naive"))
    back = test.select(*keys, "week_end", F.col("order_count").alias("actual")).join(back, [*keys, "week_end"]).join(last, keys)
    back = files.save_report(back, "state_backtest", out_dir)
    errors = back.groupBy(*keys).agg(F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("mae"),
                                     F.avg(F.abs(F.col("actual") - F.col("naive"))).alias("naive_mae"))
    out = FC.feature_forecast(split, keys, S.BUSINESS_COLUMNS).join(errors, keys, "left")
    return files.save_report(out.select(*keys, "week_end", "forecast", "mae", "naive_mae"), "state_forecast", out_dir)


def hybrid_parameter_search(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Settings of the hybrid's residual model ranked by their errors on rolling-origin back-tests; the last 12 weeks stay unseen.

    Saved as ``search_ranking``, beside ``search_forecasts`` with the forecast and actual value of each setting, fold and week.
    """
    _, train = _train_split(spark, data_dir)
    told = files.save_report(tuning.back_test(train), "search_forecasts", out_dir)
    return files.save_report(tuning.rank(told), "search_ranking", out_dir)


MODEL_NAMES = ["naive", "holt_winters", "hybrid_gbt", "hybrid_rf", "hybrid_gbt_slow", "sarima_forecast"]


def model_forecasts(spark: SparkSession, data_dir: str, keys=()) -> tuple[DataFrame, DataFrame]:
    """Every model fitted on the train weeks: long (keys..., week_end, model, forecast) and the split."""
    keys = list(keys)
    split, train = _train_split(spark, data_dir, keys)
    hw = checkpoint(FC.holt_winters_table(train, keys))
    test = split.filter(F.col("split") == "test").select(*keys, "week_end")
    last = train.groupBy(*keys).agg(F.max_by("y", "week_end").alias("forecast"))
    naive = (test.join(last, keys) if keys else test.withColumn("forecast", F.lit(last.first()["forecast"])))
    parts = [naive.withColumn("model", F.lit("naive")),
             FC.hw_forecasts(hw, keys).select(*keys, "week_end", "forecast").withColumn("model", F.lit("holt_winters"))]
    for name in ["hybrid_gbt", "hybrid_rf", "hybrid_gbt_slow"]:
        parts.append(FC.hybrid_forecast(hw, keys, model=name).select(*keys, "week_end", "forecast")
                     .withColumn("model", F.lit(name)))
    parts.append(FC.sarima_forecast(train, keys).select(*keys, "week_end", "forecast").withColumn("model", F.lit("sarima_forecast")))
    long = parts[0].select(*keys, "week_end", "model", "forecast")
    for p in parts[1:]:
        long = long.unionByName(p.select(*keys, "week_end", "model", "forecast"))
    return long, split


def benchmark_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Back-test every model on the last 12 weeks: error table with the best model flagged.

    Also writes the error table and every model's forecast beside the actual weeks.
    """
    long, split = model_forecasts(spark, data_dir)
    long = checkpoint(long)
    actual = split.filter(F.col("split") == "test").select("week_end", F.col("y").alias("actual"))
    scored = long.join(actual, "week_end", "inner")
    m = S.forecast_metrics(scored, ["model"])
    m = m.select("model", *[F.round(c, 4).alias(c) for c in ["mae", "rmse", "mape"]])
    best = F.row_number().over(Window.orderBy(F.asc_nulls_last("mape"), F.asc("model")))
    out = m.withColumn("is_best", (best == 1) & F.col("mape").isNotNull())
    wide = scored.groupBy("week_end", "actual").pivot("model", MODEL_NAMES).agg(F.first("forecast"))
    files.save_report(wide, "comparison", out_dir)
    return files.save_report(out, "metrics", out_dir)


def grid_search(spark: SparkSession, data_dir: str, grid=(0.1, 0.3, 0.5, 0.7, 0.9), folds: int = 3,
                h: int = 12, keys=()) -> DataFrame:
    """Holt-Winters parameter grid scored by rolling-origin back-tests; best setting per series.

    Origins are the last ``folds`` multiples of ``h`` weeks of the train part; each grid triple
    is scored by its mean MAPE over the folds. All triples run vectorised inside one grouped
    pandas function per series.
    """
    keys = list(keys)
    _, train = _train_split(spark, data_dir, keys)
    x, gk = D.keyed(train, keys)
    A, B, G = np.meshgrid(grid, grid, grid, indexing="ij")
    a, b, g = A.ravel(), B.ravel(), G.ravel()

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        yy = pdf.sort_values("week_end")["y"].to_numpy()
        scores, used = np.zeros(len(a)), 0
        for k in range(folds, 0, -1):
            cut = len(yy) - k * h
            if cut < 2 * FC.SEASON:
                continue
            _, _, fc = tsmath.hw_run(yy[:cut], FC.SEASON, a, b, g, h)
            act = yy[cut: cut + h]
            ok = act != 0
            if not ok.any():
                continue
            scores += 100 * np.mean(np.abs(act[ok] - fc[:, ok]) / np.abs(act[ok]), axis=1)
            used += 1
        out = pd.DataFrame({"model": "holt_winters", "alpha": a, "beta": b, "gamma": g,
                            "folds": used, "mean_mape": scores / used if used else np.nan})
        order = np.lexsort((g, b, a, out["mean_mape"].to_numpy()))
        out["is_best"] = False
        if used:
            out.loc[order[0], "is_best"] = True
        out["folds"] = out["folds"].astype("int32")
        for kk in gk:
            out.insert(0, kk, pdf[kk].iloc[0])
        return out

    schema = (f"{D._key_schema(x, gk)}, model string, alpha double, beta double, gamma double, folds int, "
              "mean_mape double, is_best boolean")
    res = x.groupBy(*gk).applyInPandas(solve, schema)
    return res if keys else res.drop(D.SERIES_KEY)


def late_delivery_risk(spark: SparkSession, data_dir: str, first: str = "2018-02-26", last: str = "2018-05-20",
                       out_dir: str | None = None) -> DataFrame:
    """The probability that an order bought from ``first`` to ``last`` arrives late, by what is known when it is placed.

    Learnt from orders bought and delivered before ``first``; the model is saved as ``risk_model``. Where those were all late or all on time,
    their late share stands for every order, and without any the probability is null; no model is saved then.
    """
    orders = checkpoint(risk.placed_orders(master_rows(spark, data_dir), read_table(spark, data_dir, "catalog"),
                                           read_table(spark, data_dir, "merchants")))
    past = orders.filter((F.col("bought") < first) & (F.col("delivered") < first))
    new = orders.filter(F.to_date("bought").between(first, last))
    share = past.agg(F.avg("is_late")).first()[0]
    if share in (None, 0.0, 1.0):
        return new.select("order_id", F.lit(share).cast("double").alias("late_probability"), "is_late")
    path = os.path.join(out_dir or work_dir(spark, "risk"), "risk_model")
    risk.fit(past).write().overwrite().save(path)
    told = risk.late_probability(new, PipelineModel.load(path))
    return told.join(new.select("order_id", "is_late"), "order_id")
