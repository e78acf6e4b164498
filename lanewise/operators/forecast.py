"""Forecasting on panels of weekly series.

* Holt-Winters (additive, season 13) is fitted per series by ``applyInPandas`` (numpy grid
  search, fully vectorised over parameter triples); its fitted/forecast table is checkpointed once
  and shared by every model built on it.
* Hybrid models learn the Holt-Winters residual from its own lags with MLlib tree ensembles
  trained on the *pooled* residual panel of all series (one distributed training, not one per
  series), then forecast recursively: each step is one ``model.transform`` over one row per
  series, and the predicted residual shifts into the lag window for the next step.
* Window models (univariate and multivariate) follow the same recursion on scaled windows.
* Seasonal ARIMA is fitted per series by exact likelihood in ``applyInPandas``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions import tsmath
from lanewise.operators.diagnostics import SERIES_KEY, _key_schema, keyed
from lanewise.session import checkpoint

SEASON = 13
HORIZON = 12

HW_SCHEMA_TAIL = ("week_end date, kind string, y double, value double, alpha double, beta double, "
                  "gamma double, sse double")


def _future_dates(last, h):
    return [last + pd.Timedelta(days=7 * k) for k in range(1, h + 1)]


def holt_winters_table(series: DataFrame, keys: list[str] = (), params: tuple | None = None,
                       m: int = SEASON, horizon: int = HORIZON, y: str = "y", fallback: str = "mean") -> DataFrame:
    """Per series: fitted rows (kind 'fitted', with y) and forecast rows (kind 'forecast').

    ``params`` = (alpha, beta, gamma) fixes the smoothing parameters; otherwise they are chosen by
    least squares. Series shorter than 2m get no fitted rows; their forecast is the series mean
    with null parameters (``fallback='mean'``) or nothing (``fallback='none'``).
    """
    x, gk = keyed(series, keys)
    x = x.select(*gk, "week_end", F.col(y).cast("double").alias("y"))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("week_end")
        yy = pdf["y"].to_numpy()
        dates = list(pd.to_datetime(pdf["week_end"]))
        future = _future_dates(dates[-1], horizon)
        rows = []
        if len(yy) >= 2 * m:
            if params is None:
                a, b, g, _ = tsmath.hw_fit(yy, m)
            else:
                a, b, g = params
            fitted, sse, fc = tsmath.hw_run(yy, m, a, b, g, horizon)
            s = float(sse[0])
            rows += [("fitted", d, v, f, a, b, g, s) for d, v, f in zip(dates, yy, fitted[0])]
            rows += [("forecast", d, None, f, a, b, g, s) for d, f in zip(future, fc[0])]
        elif fallback == "mean" and len(yy) > 0:
            mu = float(np.mean(yy))
            rows += [("forecast", d, None, mu, None, None, None, None) for d in future]
        out = pd.DataFrame(rows, columns=["kind", "week_end", "y", "value", "alpha", "beta", "gamma", "sse"])
        out["week_end"] = pd.to_datetime(out["week_end"]).dt.date
        for k in gk:
            out.insert(0, k, pdf[k].iloc[0])
        return out[[*gk, "week_end", "kind", "y", "value", "alpha", "beta", "gamma", "sse"]]

    schema = f"{_key_schema(x, gk)}, {HW_SCHEMA_TAIL}"
    out = x.groupBy(*gk).applyInPandas(solve, schema)
    return out if list(keys) else out.drop(SERIES_KEY)


def hw_forecasts(table: DataFrame, keys: list[str] = ()) -> DataFrame:
    return table.filter(F.col("kind") == "forecast").select(
        *keys, "week_end", F.col("value").alias("forecast"), "alpha", "beta", "gamma", "sse")


def hw_residuals(table: DataFrame, keys: list[str] = ()) -> DataFrame:
    return table.filter(F.col("kind") == "fitted").select(
        *keys, "week_end", "y", F.col("value").alias("fitted"), (F.col("y") - F.col("value")).alias("residual"))


# ---- recursion with an MLlib model ------------------------------------------------------------

def recursive_forecast(model, state: DataFrame, keys: list[str], steps: int,
                       next_window: Callable[[Column, Column], Column],
                       features: Callable[[Column], Column], checkpoint_every: int = 6) -> DataFrame:
    """Roll a fitted regressor forward ``steps`` times from a per-series window column ``win``.

    Each step is one ``transform`` over one row per series; the prediction is appended to the
    window by ``next_window``. Lineage is cut with a reliable checkpoint every few steps.
    Returns (keys..., step, pred).
    """
    cur = state
    for h in range(1, steps + 1):
        x = cur.withColumn("_features", features(F.col("win")))
        x = model.transform(x).withColumnRenamed("_prediction", f"_p{h}").drop("_features")
        cur = x.withColumn("win", next_window(F.col("win"), F.col(f"_p{h}")))
        if checkpoint_every and h % checkpoint_every == 0 and h < steps:
            cur = checkpoint(cur)
    preds = F.explode(F.array(*[F.struct(F.lit(h).alias("step"), F.col(f"_p{h}").alias("pred"))
                                for h in range(1, steps + 1)]))
    return cur.select(*keys, preds.alias("_s")).select(*keys, F.col("_s.step").alias("step"),
                                                       F.col("_s.pred").alias("pred"))


def _shift(win: Column, pred: Column) -> Column:
    return F.concat(F.slice(win, 2, F.size(win) - 1), F.array(pred.cast("double")))


def _vec(win: Column) -> Column:
    return array_to_vector(win)


TREE_MODELS = {
    "hybrid_gbt": lambda: GBTRegressor(maxIter=50, maxDepth=3, stepSize=0.05, subsamplingRate=1.0, seed=42),
    "hybrid_rf": lambda: RandomForestRegressor(numTrees=50, maxDepth=30, minInstancesPerNode=1,
                                               featureSubsetStrategy="all", seed=42),
    "hybrid_gbt_slow": lambda: GBTRegressor(maxIter=150, stepSize=0.01, minInstancesPerNode=5, seed=42),
}


def hybrid_forecast(hw: DataFrame, keys: list[str] = (), model: str | Callable[[], Estimator] = "hybrid_gbt", lags: int = 3,
                    horizon: int = HORIZON) -> DataFrame:
    """Holt-Winters forecast + a regression model's recursive forecast of the residual.

    ``model`` is one of TREE_MODELS or makes an MLlib regressor.

    ``hw`` is the (checkpointed) output of ``holt_winters_table``. Returns (keys..., week_end,
    forecast, base). Series without a Holt-Winters fit keep the fallback forecast.
    """
    keys = list(keys)
    res = hw_residuals(hw, keys)
    w = Window.partitionBy(*keys).orderBy("week_end")
    lagged = res.withColumn("win", F.array(*[F.lag("residual", k).over(w) for k in range(lags, 0, -1)]))
    train = lagged.filter(F.forall("win", lambda v: v.isNotNull())) \
        .select(_vec(F.col("win")).alias("_features"), F.col("residual").alias("label"))
    base = hw_forecasts(hw, keys)
    if train.isEmpty():  # no series is long enough for a Holt-Winters fit
        return base.select(*keys, "week_end", "forecast", F.col("forecast").alias("base"))
    est = TREE_MODELS.get(model, model)().setFeaturesCol("_features").setLabelCol("label").setPredictionCol("_prediction")
    fitted_model = est.fit(train)
    # the window after the last fitted week: its last `lags` residuals, oldest first
    seed = lagged.withColumn("_last", F.max("week_end").over(Window.partitionBy(*keys))) \
        .filter(F.col("week_end") == F.col("_last")) \
        .select(*keys, _shift(F.col("win"), F.col("residual")).alias("win"))
    steps = recursive_forecast(fitted_model, seed, keys, horizon, _shift, _vec)
    base = base.withColumn(
        "step", F.row_number().over(Window.partitionBy(*keys).orderBy("week_end")))
    out = base.join(steps, [*keys, "step"], "left")
    return out.select(*keys, "week_end", (F.col("forecast") + F.coalesce(F.col("pred"), F.lit(0.0))).alias("forecast"),
                      F.col("forecast").alias("base"))


# ---- seasonal ARIMA -------------------------------------------------------------------------

def sarima_forecast(series: DataFrame, keys: list[str] = (), horizon: int = HORIZON, s: int = 12,
                    y: str = "y") -> DataFrame:
    """Seasonal ARIMA (1,1,1)(1,1,1)s per series: (keys..., week_end, forecast, fitted, ar, ma, seasonal_ar, seasonal_ma).

    A series below two seasons and a week gets its mean, with ``fitted`` false and no coefficients.
    """
    x, gk = keyed(series, keys)
    x = x.select(*gk, "week_end", F.col(y).cast("double").alias("y"))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("week_end")
        yy = pdf["y"].to_numpy()
        told = tsmath.sarima_forecast(yy, horizon, s)
        ahead, best = told or (np.full(horizon, float(np.mean(yy))), [None] * 4)
        out = pd.DataFrame({"week_end": [d.date() for d in _future_dates(pd.to_datetime(pdf["week_end"]).iloc[-1], horizon)],
                            "forecast": ahead, "fitted": told is not None})
        for name, value in zip(["ar", "ma", "seasonal_ar", "seasonal_ma"], best):
            out[name] = value
        for k in reversed(gk):
            out.insert(0, k, pdf[k].iloc[0])
        return out

    schema = f"{_key_schema(x, gk)}, week_end date, forecast double, fitted boolean, ar double, ma double, seasonal_ar double, seasonal_ma double"
    out = x.groupBy(*gk).applyInPandas(solve, schema)
    return out if list(keys) else out.drop(SERIES_KEY)


# ---- window models --------------------------------------------------------------------------

def window_ar_forecast(split: DataFrame, stationary: DataFrame, keys: list[str] = (), n: int = 8,
                       horizon: int = HORIZON) -> DataFrame:
    """Univariate window model on the train rows of ``split`` (keys..., week_end, y, split).

    ``stationary`` holds (keys..., is_stationary) of the train series; non-stationary series are
    differenced once. Values are scaled to 0..1 with train bounds, windows of ``n`` weeks feed a
    pooled linear autoregression, forecasts are rolled forward and the scaling and differencing
    undone. Returns (keys..., week_end, forecast) for the ``horizon`` weeks after the train end.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("week_end")
    whole = Window.partitionBy(*keys)
    tr = split.filter(F.col("split") == "train").select(*keys, "week_end", "y")
    tr = tr.join(stationary.select(*keys, "is_stationary"), keys, "left") if keys else \
        tr.withColumn("is_stationary", F.lit(stationary.first()["is_stationary"]))
    d = F.when(F.coalesce(F.col("is_stationary"), F.lit(False)), 0).otherwise(1)
    tr = tr.withColumn("_d", d).withColumn("z", F.when(F.col("_d") == 1, F.col("y") - F.lag("y").over(w))
                                           .otherwise(F.col("y"))).filter(F.col("z").isNotNull())
    tr = tr.withColumns({"_lo": F.min("z").over(whole), "_hi": F.max("z").over(whole),
                         "_last_y": F.max_by("y", "week_end").over(whole),
                         "_last": F.max("week_end").over(whole)})
    rng = F.when(F.col("_hi") == F.col("_lo"), F.lit(1.0)).otherwise(F.col("_hi") - F.col("_lo"))
    tr = tr.withColumn("s", (F.col("z") - F.col("_lo")) / rng)
    tr = tr.withColumn("win", F.collect_list("s").over(w.rowsBetween(-n, -1)))
    train = tr.filter(F.size("win") == n).select(_vec(F.col("win")).alias("_features"), F.col("s").alias("label"))
    lr = LinearRegression(featuresCol="_features", labelCol="label", predictionCol="_prediction", regParam=0.0)
    model = lr.fit(train)
    seed = tr.filter(F.col("week_end") == F.col("_last")).select(
        *keys, _shift(F.col("win"), F.col("s")).alias("win"), "_lo", "_hi", "_d", "_last_y", "_last")
    steps = recursive_forecast(model, seed, [*keys, "_lo", "_hi", "_d", "_last_y", "_last"], horizon, _shift, _vec)
    z = F.col("_lo") + F.col("pred") * F.when(F.col("_hi") == F.col("_lo"), F.lit(1.0)).otherwise(F.col("_hi") - F.col("_lo"))
    steps = steps.withColumn("zhat", z)
    cum = F.sum("zhat").over(Window.partitionBy(*keys).orderBy("step").rowsBetween(Window.unboundedPreceding, 0))
    fc = F.when(F.col("_d") == 1, F.col("_last_y") + cum).otherwise(F.col("zhat"))
    return steps.select(*keys, F.date_add("_last", F.col("step") * 7).alias("week_end"), fc.alias("forecast"))


def window_multivariate_forecast(panel: DataFrame, last_count: float, features: list[str], target: str = "order_count",
                                 n: int = 8, val: int = 12, test: int = 12) -> DataFrame:
    """Multivariate window model on the weekly panel (log1p-differenced features of one series).

    Windows of ``n`` weeks of every feature predict the next week's target; the model is trained
    on the train part (before ``val`` + ``test`` weeks). Forecasting rolls over the ``test`` weeks
    with the other features held at the last known row, then undoes the difference and log from
    ``last_count`` (the raw target of the last week before the test part).
    Returns (week_end, forecast).
    """
    everyone = Window.partitionBy()  # one series of weekly rows: bounded by the calendar
    w = Window.orderBy("week_end")
    x = panel.withColumn("_rn_desc", F.row_number().over(Window.orderBy(F.desc("week_end"))))
    x = x.withColumn("row", F.array(*[F.col(c).cast("double") for c in features]))
    x = x.withColumn("win", F.collect_list("row").over(w.rowsBetween(-n, -1)))
    train = x.filter((F.col("_rn_desc") > val + test) & (F.size("win") == n)) \
        .select(_vec(F.flatten("win")).alias("_features"), F.col(target).alias("label"))
    lr = LinearRegression(featuresCol="_features", labelCol="label", predictionCol="_prediction",
                          regParam=0.1, elasticNetParam=0.0)
    model = lr.fit(train)
    ti = features.index(target)
    start = x.withColumn("_first_test", F.min(F.when(F.col("_rn_desc") <= test, F.col("week_end"))).over(everyone)) \
        .filter(F.col("week_end") == F.col("_first_test")).select(F.col("win"), F.col("week_end").alias("_t0"))

    def next_window(win, pred):
        last = F.element_at(win, -1)
        new_row = F.transform(last, lambda v, i: F.when(i == ti, pred.cast("double")).otherwise(v))
        return F.concat(F.slice(win, 2, n - 1), F.array(new_row))

    steps = recursive_forecast(model, start, ["_t0"], test, next_window, lambda win: _vec(F.flatten(win)))
    cum = F.sum("pred").over(Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0))
    fc = F.expm1(F.log1p(F.lit(float(last_count))) + cum)
    return steps.select(F.date_add("_t0", (F.col("step") - 1) * 7).alias("week_end"), fc.alias("forecast"))


RIDGES = (300.0, 1e3, 3e3, 1e4, 1e6)


def _steps_ahead(x: np.ndarray, d: np.ndarray, n: int, horizon: int, ridge: float) -> np.ndarray:
    """The next ``horizon`` values of ``d``, told from the ``n`` rows of ``x`` before each; rows to come repeat the last one."""
    known = np.concatenate([x, np.repeat(x[-1:], horizon - 1, axis=0)])
    windows = np.lib.stride_tricks.sliding_window_view(known, n, axis=0).reshape(len(known) - n + 1, -1)
    windows = np.hstack([windows, np.ones((len(windows), 1))])
    past = windows[:len(x) - n]
    weights = np.linalg.solve(past.T @ past + ridge * np.eye(past.shape[1]), past.T @ d[n:])
    return windows[len(x) - n:] @ weights


def feature_forecast(weeks: DataFrame, keys: list[str], features: list[str], target: str = "order_count", n: int = 8,
                     horizon: int = HORIZON, least: int = 26) -> DataFrame:
    """(keys..., week_end, forecast) of ``target`` for the ``horizon`` weeks after each series, from several features of its past weeks.

    ``weeks`` has one row for each series and week, without gaps. All values become differences of ln(1 + value) between weeks. A ridge
    regression per series tells the target's difference from the features of the ``n`` weeks before; weeks to come repeat the last known
    features. Of RIDGES it takes the one that would have forecast the series' own last ``horizon`` weeks, and those before, best. A series
    below ``least`` weeks repeats its last value. Only one row for each week of a series meets in a task.
    """
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("week_end")
        y = np.log1p(pdf[target].to_numpy(float))
        steps = np.zeros(horizon)
        if len(pdf) >= least:
            x, d = np.diff(np.log1p(pdf[features].to_numpy(float)), axis=0), np.diff(y)
            scale = x.std(axis=0)
            x /= np.where(scale > 0, scale, 1)
            errors = np.zeros(len(RIDGES))
            for end in range(len(x) - horizon, max(least, len(x) - 3 * horizon) - 1, -horizon):
                errors += [np.abs(np.cumsum(d[end:end + horizon] - _steps_ahead(x[:end], d[:end], n, horizon, r))).sum() for r in RIDGES]
            ridge = RIDGES[errors.argmin()] if errors.any() else RIDGES[-1]
            steps = _steps_ahead(x, d, n, horizon, ridge)
        out = pd.DataFrame({"week_end": [d.date() for d in _future_dates(pd.to_datetime(pdf["week_end"]).iloc[-1], horizon)],
                            "forecast": np.expm1(y[-1] + np.cumsum(steps))})
        for k in reversed(keys):
            out.insert(0, k, pdf[k].iloc[0])
        return out

    x = weeks.select(*keys, "week_end", target, *features)
    return x.groupBy(*keys).applyInPandas(solve, f"{_key_schema(x, keys)}, week_end date, forecast double")


# ---- reference SQL -------------------------------------------------------------------------

def _hw_fixed_sql(alpha: float, beta: float, gamma: float, m: int = SEASON, horizon: int = HORIZON) -> str:
    from lanewise.operators.series import _WEEKLY_CTE
    a, b, g = alpha, beta, gamma
    return f"""WITH RECURSIVE {_WEEKLY_CTE},
y AS (SELECT row_number() OVER (ORDER BY week_end) AS t, week_end, y FROM wy),
nn AS (SELECT count(*) AS n, max(week_end) AS last FROM y),
i1 AS (SELECT (avg(y) FILTER (WHERE t BETWEEN {m + 1} AND {2 * m}) - avg(y) FILTER (WHERE t <= {m})) / {m} AS b0,
              avg(y) FILTER (WHERE t <= {m}) AS m1 FROM y),
i2 AS (SELECT b0, m1 - b0 * {(m + 1) / 2} AS l0 FROM i1),
se AS (SELECT list(((p.y - (l0 + b0 * p.t)) + (q.y - (l0 + b0 * (p.t + {m})))) / 2 ORDER BY p.t) AS s0
       FROM y p JOIN y q ON q.t = p.t + {m}, i2 WHERE p.t <= {m}),
rec(t, l, b, s, fitted) AS (
  SELECT 0, l0, b0, s0, CAST(NULL AS DOUBLE) FROM i2, se
  UNION ALL
  SELECT r.t + 1,
         {a} * (y.y - r.s[1]) + (1 - {a}) * (r.l + r.b),
         {b} * (({a} * (y.y - r.s[1]) + (1 - {a}) * (r.l + r.b)) - r.l) + (1 - {b}) * r.b,
         list_append(r.s[2:], {g} * (y.y - r.l - r.b) + (1 - {g}) * r.s[1]),
         r.l + r.b + r.s[1]
  FROM rec r JOIN y ON y.t = r.t + 1
)
SELECT y.week_end, 'fitted' AS kind, rec.fitted AS value
FROM rec JOIN y ON y.t = rec.t, nn WHERE nn.n >= {2 * m}
UNION ALL
SELECT CAST(nn.last + INTERVAL (7 * h) DAY AS DATE), 'forecast', rec.l + h * rec.b + rec.s[((h - 1) % {m}) + 1]
FROM rec, nn, range(1, {horizon + 1}) hh(h) WHERE rec.t = nn.n AND nn.n >= {2 * m}"""


HOLT_WINTERS_FIXED_SQL = _hw_fixed_sql(0.3, 0.1, 0.1)
