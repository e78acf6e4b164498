"""Weekly series jobs: demand series, business activity, supervised features and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import series as S
from lanewise.plans.etl import master_rows, ordered_rows
from lanewise.sources import files


def weekly_series(spark: SparkSession, data_dir: str, start=S.DEFAULT_START, end=S.DEFAULT_END) -> DataFrame:
    """Gap-filled weekly distinct orders of the delivered master rows, cut to the study window."""
    return S.weekly_series(ordered_rows(spark, data_dir), [], start, end).select("week_end", "order_count")


def weekly_series_by_state(spark: SparkSession, data_dir: str, start=S.DEFAULT_START,
                           end=S.DEFAULT_END) -> DataFrame:
    """The same series for every customer state at once, each over its own span."""
    s = S.weekly_series(ordered_rows(spark, data_dir, customers=True), ["customer_state"], start, end)
    return s.select("customer_state", "week_end", "order_count")


def weekly_y(spark: SparkSession, data_dir: str, keys=(), start=S.DEFAULT_START, end=S.DEFAULT_END) -> DataFrame:
    """Series as ``(keys..., week_end, y double)``; keys [] (national) or ["customer_state"]."""
    return S.as_y(S.weekly_series(ordered_rows(spark, data_dir, customers=bool(keys)), list(keys), start, end)) \
        .select(*keys, "week_end", "y")


def weekly_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.weekly_business(master_rows(spark, data_dir, customers=False))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.lag_features(weekly_y(spark, data_dir)).select("week_end", "y", "lag_1", "lag_2", "lag_3")


def series_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.differences(weekly_y(spark, data_dir)).select("week_end", "y", "diff1", "diff2", "restored")


def sliding_windows(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    return S.sliding_windows(weekly_y(spark, data_dir), n=n).select("week_end", "history", "target")


def chrono_split(spark: SparkSession, data_dir: str, test: int = 12, val: int = 0) -> DataFrame:
    return S.chrono_split(weekly_y(spark, data_dir), test=test, val=val).select("week_end", "y", "split")


def naive_forecast(spark: SparkSession, data_dir: str, h: int = 12) -> DataFrame:
    return S.naive_forecast(weekly_y(spark, data_dir), h=h)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.minmax_scale(chrono_split(spark, data_dir)).select("week_end", "y", "split", "scaled")


def multivariate_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    m = master_rows(spark, data_dir, customers=False)
    return S.multivariate_panel(S.weekly_business(m), S.weekly_counts(m))


def acf(spark: SparkSession, data_dir: str, nlags: int = 26, out_dir: str | None = None) -> DataFrame:
    """Autocorrelation of the weekly series at lags 0..nlags, also written as CSV."""
    return files.save_report(S.acf(weekly_y(spark, data_dir), nlags=nlags), "acf", out_dir)


def backtest_naive_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.naive_backtest(S.chrono_split(weekly_y(spark, data_dir)))
