"""What jobs write, what they read, and how they act on short or odd input."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanewise.functions import tsmath
from lanewise.operators import forecast, kpis, series
from lanewise.plans import dashboards, etl, forecasting, textmining
from lanewise.plans import series as weekly
from lanewise.session import shared_dir
from lanewise.sources import files, holidays
from tests.conftest import data_dir


@pytest.mark.parametrize("job, table", [
    (dashboards.kpi_state, "kpi_state"), (dashboards.kpi_month, "kpi_month"), (weekly.acf, "acf"), (forecasting.adf_test, "adf"),
    (textmining.tfidf_by_score, "keywords_by_score"), (etl.quarantine_orders, "orders"), (etl.quarantine_orders, "quarantine"),
    (textmining.topic_expand, "topics"), (forecasting.hybrid_forecast, "forecast")])
def test_reports_are_saved_without_being_asked(spark, job, table):
    top = os.path.join(shared_dir(spark).removeprefix("file:"), "lanewise-out")
    before = set(os.listdir(top)) if os.path.isdir(top) else set()
    rows = job(spark, data_dir("sf0.01"))
    new = [os.path.join(top, d, table) for d in set(os.listdir(top)) - before if os.path.isdir(os.path.join(top, d, table))]
    assert len(new) == 1
    if table == "orders":
        assert spark.read.parquet(new[0]).count() > 0
    elif table == "quarantine":
        assert spark.read.parquet(new[0]).count() == rows.count()
    else:
        saved = spark.read.option("header", True).csv(new[0])
        assert saved.count() == rows.count() and set(saved.columns) == set(rows.columns)


@pytest.mark.parametrize("job", [dashboards.yoy_growth, dashboards.approx_weekly_distinct, weekly.weekly_series, weekly.weekly_business, etl.filter_report])
def test_customers_are_read_only_where_they_are_used(spark, job):
    plan = job(spark, data_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert "customer_zip_code_prefix" not in plan and "customer_unique_id" not in plan


def _weeks(spark, n):
    start = dt.date(2017, 1, 1)
    return spark.createDataFrame([(start + dt.timedelta(7 * i), float(10 + i % 5)) for i in range(n)], "week_end date, y double")


@pytest.mark.parametrize("model", ["hybrid_gbt", "hybrid_rf", "hybrid_gbt_slow"])
def test_short_series_fall_back_to_the_base_forecast(spark, model):
    hw = forecast.holt_winters_table(_weeks(spark, 20))
    got = [tuple(r) for r in forecast.hybrid_forecast(hw, model=model).select("week_end", "forecast").orderBy("week_end").collect()]
    assert got == [tuple(r) for r in forecast.hw_forecasts(hw).select("week_end", "forecast").orderBy("week_end").collect()]


def test_a_model_without_valid_pairs_keeps_its_row(spark):
    rows = [("a", 1.0, 2.0), ("a", None, 2.0), ("b", 1.0, None), ("b", 1.0, float("nan"))]
    got = {r["model"]: r for r in series.forecast_metrics(spark.createDataFrame(rows, "model string, actual double, forecast double"), ["model"]).collect()}
    assert (got["a"]["n_test"], got["a"]["mae"], got["a"]["mape"]) == (1, 1.0, 100.0)
    assert got["b"]["n_test"] == 0 and got["b"]["mae"] is None and got["b"]["mape"] is None


def test_nearly_constant_series_are_not_constant():
    y = 5e6 + np.random.default_rng(0).integers(0, 9, 80)
    assert tsmath.pacf_yule_walker(y, 5)[1] is not None and tsmath.adf_test(y) is not None
    assert tsmath.pacf_yule_walker(np.full(80, 3.0), 5)[1] is None and tsmath.adf_test(np.full(80, 3.0)) is None


def test_sales_to_unknown_states_are_invoiced(spark):
    rows = [("SP", dt.datetime(2018, 1, 3), 10.0), (None, dt.datetime(2018, 1, 9), 6.0), (None, dt.datetime(2018, 1, 2), 2.0)]
    got = kpis.invoicing_phasing(spark.createDataFrame(rows, "customer_state string, order_delivered_customer_date timestamp, price double"))
    assert sorted((str(r[0]), r["week_of_month"], r["share_percent"]) for r in got.collect()) == [("None", 1, 25.0), ("None", 2, 75.0), ("SP", 1, 100.0)]


def test_black_awareness_day_is_national_since_2024(spark):
    years = spark.createDataFrame([(2023,), (2024,)], "year int")
    assert [r["date"] for r in holidays.national_holidays(years).filter(F.col("date").like("%-11-20")).collect()] == ["2024-11-20"]


def test_xml_keeps_outer_blanks(spark, tmp_path):
    df = spark.createDataFrame([(" x ",), ("y",)], "name string")
    files.write_xml(df, str(tmp_path / "x"))
    assert {r["name"] for r in files.read_xml(spark, str(tmp_path / "x"), df.schema).collect()} == {" x ", "y"}


def test_state_forecasts_and_their_errors(spark, tmp_path):
    rows = forecasting.hybrid_state_forecast(spark, data_dir("sf0.01"), str(tmp_path)).collect()
    states = {r["customer_state"] for r in weekly.weekly_series_by_state(spark, data_dir("sf0.01")).select("customer_state").distinct().collect()}
    by_state = {s: [r for r in rows if r["customer_state"] == s] for s in states}
    assert len(rows) == 12 * len(states) and all(len({r["week_end"] for r in own}) == 12 for own in by_state.values())
    assert all(np.isfinite(r["forecast"]) and (r["mae"] is None or r["rmse"] >= r["mae"] - 1e-9) for r in rows)
    back = spark.read.option("header", True).csv(str(tmp_path / "state_backtest")).filter("customer_state = 'SP'").collect()
    wrong = [abs(float(r["actual"]) - float(r["forecast"])) for r in back]
    assert len(wrong) == 12 and np.isclose(np.mean(wrong), by_state["SP"][0]["mae"])


def test_risk_uses_only_what_is_known_at_purchase(spark, monkeypatch):
    def run(delay):
        def rows(*args):
            later = F.col("order_purchase_timestamp") >= "2018-02-26"
            moved = F.col("order_delivered_customer_date") + F.make_dt_interval(F.when(later, delay).otherwise(0))
            return etl.master_rows(*args).withColumn("order_delivered_customer_date", moved)
        monkeypatch.setattr(forecasting, "master_rows", rows)
        return {r["order_id"]: r["late_probability"] for r in forecasting.late_delivery_risk(spark, data_dir("odd")).collect()}

    told, moved = run(0), run(40)
    assert told.keys() == moved.keys() and len(told) > 100
    assert all(0 <= p <= 1 and abs(p - moved[k]) < 1e-9 for k, p in told.items())


def test_risk_without_past_orders_is_unknown(spark):
    got = forecasting.late_delivery_risk(spark, data_dir("odd"), first="2016-01-01", last="2016-12-31").collect()
    assert got and all(r["late_probability"] is None for r in got)


def test_refreshed_tables_agree(spark, tmp_path):
    for _ in range(2):  # the second run replaces the tables
        got = {r["table_name"]: r for r in dashboards.dashboard_refresh(spark, data_dir("odd"), str(tmp_path)).collect()}
        assert got["master"][1:] == got["master_csv"][1:]
        assert got["kpi_month"][2:] == got["master"][2:] and got["kpi_state"]["orders"] <= got["master"]["orders"]
        assert got["forecast"]["row_count"] == weekly.weekly_series(spark, data_dir("odd")).count()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_rows_counted_while_fusing_equal_the_report(spark, tmp_path, folder):
    saved = etl.master_etl(spark, data_dir(folder), str(tmp_path))
    counted = spark.read.option("header", True).csv(str(tmp_path / "filter_report")).collect()
    report = etl.filter_report(spark, data_dir(folder)).first().asDict()
    assert [{k: int(v) for k, v in r.asDict().items()} for r in counted] == [report] and saved.count() == report["kept_rows"]
