"""Forecasts of many series at once, and the parameter search: no look ahead, and one series alone gives the same rows."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from lanewise.operators import evaluate, tuning
from lanewise.operators import forecast as FC
from lanewise.plans import forecasting
from lanewise.plans import series as weekly
from lanewise.sources.tables import SCHEMAS

from .conftest import data_dir

START = dt.date(2017, 1, 1)


def weeks(spark, values):
    return spark.createDataFrame([(START + dt.timedelta(weeks=i), float(v)) for i, v in enumerate(values)], "week_end date, y double")


def test_folds_never_learn_from_later_weeks(spark):
    rng = np.random.default_rng(1)
    y = 50 + 10 * np.sin(np.arange(70)) + rng.normal(size=70)
    folds = tuning.rolling_folds(weeks(spark, y)).groupBy("fold", "part").agg(F.min("week_end").alias("a"), F.max("week_end").alias("b"), F.count("*").alias("n"))
    part = {(r["fold"], r["part"]): r for r in folds.collect()}
    assert {f for f, _ in part} == {0, 6, 12}
    for f in (0, 6, 12):
        assert part[f, "test"]["n"] == 12 and part[f, "train"]["n"] == 70 - 12 - f
        assert part[f, "train"]["b"] < part[f, "test"]["a"] and part[f, "test"]["b"] == START + dt.timedelta(weeks=69 - f)
    assert tuning.rolling_folds(weeks(spark, y[:43])).select("fold").distinct().count() == 1

    grid = [("linear", str(r), lambda r=r: LinearRegression(regParam=r)) for r in (0.0, 1.0)]
    told = {(r["settings"], r["fold"], r["week_end"]): r for r in tuning.back_test(weeks(spark, y), grid).collect()}
    assert len(told) == 2 * 3 * 12
    y[-15:] += 100  # all test weeks of the first fold and the last three to learn from of none but it
    again = {(r["settings"], r["fold"], r["week_end"]): r for r in tuning.back_test(weeks(spark, y), grid).collect()}
    assert all(math.isclose(told[k]["forecast"], again[k]["forecast"], abs_tol=1e-6) for k in told if k[1] == 12)
    assert any(abs(told[k]["forecast"] - again[k]["forecast"]) > 1 for k in told if k[1] == 0)


def test_settings_are_ranked_by_percentage_error(spark):
    rows = [("a", "x", f, START, 10.0, 10.0 + e) for f, e in ((0, 1.0), (6, 3.0))] + [("b", "x", f, START, 10.0, 11.0) for f in (0, 6)]
    got = {r["model"]: r for r in tuning.rank(spark.createDataFrame(rows, "model string, settings string, fold int, week_end date, actual double, forecast double")).collect()}
    assert (got["a"]["mae"], got["a"]["mape"], got["a"]["rank_no"], got["b"]["rank_no"]) == (2.0, 20.0, 2, 1)
    assert tuning.back_test(weeks(spark, range(20))).count() == 0


def panel(spark, states, change=0.0):
    """Weekly counts made up for the test: next week's orders follow this week's sellers."""
    rows = []
    for k, (state, n) in enumerate(states):
        rng = np.random.default_rng(k)
        sellers = rng.integers(5, 50, n + 1)
        rows += [(state, START + dt.timedelta(weeks=t), int(2 * sellers[t] + (change if t >= n - 12 else 0)), int(sellers[t + 1])) for t in range(n)]
    return spark.createDataFrame(rows, "state string, week_end date, order_count long, sellers long")


def test_one_series_alone_gives_the_same_forecast(spark):
    states = [("A", 120), ("B", 70), ("C", 10)]
    table = panel(spark, states)
    got = {(r["state"], r["week_end"]): r["forecast"] for r in FC.feature_forecast(table, ["state"], ["sellers"]).collect()}
    assert len(got) == 36 and all(map(math.isfinite, got.values()))
    alone = FC.feature_forecast(table.filter("state = 'B'"), ["state"], ["sellers"]).collect()
    assert all(math.isclose(r["forecast"], got["B", r["week_end"]], rel_tol=1e-6) for r in alone) and len(alone) == 12
    last = table.filter("state = 'C'").orderBy(F.desc("week_end")).first()["order_count"]
    assert all(math.isclose(v, last) for (s, _), v in got.items() if s == "C")


def test_state_forecast_from_business_features(spark):
    out = forecasting.state_multivariate_forecast(spark, data_dir("sf0.001")).collect()
    per_state = {}
    for r in out:
        per_state.setdefault(r["customer_state"], []).append(r)
    assert per_state and all(len(rows) == 12 and all(math.isfinite(r["forecast"]) for r in rows) for rows in per_state.values())


@pytest.mark.parametrize("job", [forecasting.window_ar, forecasting.window_multivariate])
def test_window_models_forecast_the_test_weeks(spark, job):
    rows = job(spark, data_dir("sf0.01")).collect()
    days = sorted(r["week_end"] for r in rows)
    assert len(days) == 12 and all((b - a).days == 7 for a, b in zip(days, days[1:])) and all(math.isfinite(r["forecast"]) for r in rows)


def test_smoothing_grid_keeps_one_best_setting(spark):
    rows = forecasting.grid_search(spark, data_dir("sf0.01"), grid=(0.1, 0.5)).collect()
    assert len(rows) == 8 and [r["mean_mape"] for r in rows if r["is_best"]] == [min(r["mean_mape"] for r in rows)]


def test_stored_forecast_goes_by_date_or_else_by_position(spark):
    test = weeks(spark, [5, 6, 7]).withColumn("k", F.lit("a"))
    test = test.unionByName(test.withColumn("k", F.lit("b")))
    stored = [("a", str(START + dt.timedelta(weeks=1)), 60.0), ("b", "2030-01-01", 1.0), ("b", "2030-02-01", 2.0)]
    got = evaluate.align_forecast(test, spark.createDataFrame(stored, "k string, date string, forecast double"), ["k"]).orderBy("k", "week_end").collect()
    assert [(r["k"], r["forecast"], r["aligned_by"]) for r in got] == [
        ("a", None, "date"), ("a", 60.0, "date"), ("a", None, "date"), ("b", 1.0, "position"), ("b", 2.0, "position"), ("b", None, "position")]


def test_counting_orders_reads_no_line_column_but_the_order(spark, tmp_path):
    orders = [(o, "c", status, *["2018-01-03 10:00:00"] * 5) for o, status in [("a", "delivered"), ("a", "delivered"), ("b", "delivered"), ("d", "shipped")]]
    lines = [(o, i, "p", "s", "2018-01-09 00:00:00", 1.0, 0.5) for o in ("a", "d") for i in (1, 2)]  # b has none
    for name, rows in (("purchases", orders), ("order_lines", lines)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    counted = weekly.weekly_series(spark, str(tmp_path))
    assert [tuple(r) for r in weekly.weekly_series(spark, str(tmp_path), end=None).select("order_count").collect()] == [(1,)]
    assert "seller_id" not in counted._jdf.queryExecution().executedPlan().toString()
