"""Series diagnostics that need a per-series solver: PACF (Yule-Walker) and the ADF unit-root test.

Both run as ``groupBy(keys).applyInPandas``: each series goes to one Python worker as an Arrow
batch, the numpy kernel solves it, and one small result table per series comes back.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions import tsmath

SERIES_KEY = "_series"


def keyed(series: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Grouping columns for a panel; the keyless series gets one constant group column."""
    keys = list(keys)
    if keys:
        return series, keys
    return series.withColumn(SERIES_KEY, F.lit(0)), [SERIES_KEY]


def _key_schema(df: DataFrame, keys: list[str]) -> str:
    return ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys)


def _drop_key(df: DataFrame, keys_in: list[str]) -> DataFrame:
    return df if keys_in else df.drop(SERIES_KEY)


def pacf(series: DataFrame, keys: list[str] = (), nlags: int = 26, y: str = "y") -> DataFrame:
    """(keys..., lag, pacf) for lags 0..nlags of each series."""
    x, gk = keyed(series, keys)
    x = x.select(*gk, "week_end", F.col(y).cast("double").alias("y"))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("week_end")
        vals = tsmath.pacf_yule_walker(pdf["y"].to_numpy(), nlags)
        out = pd.DataFrame({"lag": np.arange(nlags + 1, dtype="int32"), "pacf": vals})
        for k in gk:
            out.insert(0, k, pdf[k].iloc[0])
        return out[[*gk, "lag", "pacf"]]

    schema = f"{_key_schema(x, gk)}, lag int, pacf double"
    return _drop_key(x.groupBy(*gk).applyInPandas(solve, schema), list(keys))


def differenced(series: DataFrame, keys: list[str], d: int, y: str = "y") -> DataFrame:
    """The series differenced d times, as rows (keys..., week_end, y, diff_order)."""
    from pyspark.sql import Window
    w = Window.partitionBy(*keys).orderBy("week_end")
    x = series.select(*keys, "week_end", F.col(y).cast("double").alias("y"))
    for _ in range(d):
        x = x.withColumn("y", F.col("y") - F.lag("y", 1).over(w)).filter(F.col("y").isNotNull())
    return x.withColumn("diff_order", F.lit(d))


def adf_test(series: DataFrame, keys: list[str] = (), orders=(0, 1, 2), y: str = "y") -> DataFrame:
    """ADF statistic, MacKinnon p-value, chosen lag and regression rows for each series and d."""
    keys = list(keys)
    parts = [differenced(series, keys, d, y) for d in orders]
    x = parts[0]
    for p in parts[1:]:
        x = x.unionByName(p)
    x, gk = keyed(x, keys)
    gk = [*gk, "diff_order"]

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("week_end")
        res = tsmath.adf_test(pdf["y"].to_numpy())
        row = {k: pdf[k].iloc[0] for k in gk}
        if res is None:
            row.update(adf_statistic=None, p_value=None, used_lag=None, n_obs=None, is_stationary=None)
        else:
            stat, p, lag, nobs = res
            row.update(adf_statistic=stat, p_value=p, used_lag=lag, n_obs=nobs, is_stationary=bool(p < 0.05))
        out = pd.DataFrame([row])
        out["diff_order"] = out["diff_order"].astype("int32")
        out["used_lag"] = out["used_lag"].astype("Int32")
        out["n_obs"] = out["n_obs"].astype("Int64")
        out["is_stationary"] = out["is_stationary"].astype("boolean")
        return out[[*gk, "adf_statistic", "p_value", "used_lag", "n_obs", "is_stationary"]]

    schema = (f"{_key_schema(x, gk)}, adf_statistic double, p_value double, used_lag int, "
              "n_obs bigint, is_stationary boolean")
    return _drop_key(x.groupBy(*gk).applyInPandas(solve, schema), keys)
