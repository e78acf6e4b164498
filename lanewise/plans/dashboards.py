"""Dashboard and board jobs over the master rows."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.timefx import parse_ts
from lanewise.operators import boards, kpis, periods, promises, series
from lanewise.plans.etl import master_etl, master_rows
from lanewise.plans.forecasting import history_and_forecast
from lanewise.plans.textmining import cleaned
from lanewise.session import work_dir
from lanewise.sources import files
from lanewise.sources.tables import read_distinct, read_table


def kpi_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Logistics KPIs per customer state."""
    return files.save_report(kpis.kpi_by_state(master_rows(spark, data_dir)), "kpi_state", out_dir)


def kpi_month(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orders, revenue and mean lead time per purchase month."""
    return files.save_report(kpis.kpi_by_month(master_rows(spark, data_dir, customers=False)), "kpi_month", out_dir)


def late_rate_by_state_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.late_rate_by_state_orders(master_rows(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return kpis.top_states(kpis.kpi_by_state(master_rows(spark, data_dir)), n)


def region_vs_benchmark(spark: SparkSession, data_dir: str, benchmark: str = "SP") -> DataFrame:
    return kpis.region_vs_benchmark(kpis.kpi_by_state(master_rows(spark, data_dir)), benchmark)


def rising_delay_lanes(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return kpis.rising_delay_lanes(master_rows(spark, data_dir), k)


def regional_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.regional_share(master_rows(spark, data_dir))


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.yoy_growth(master_rows(spark, data_dir, customers=False))


def invoicing_phasing(spark: SparkSession, data_dir: str, lag_days: dict[str, int] | None = None) -> DataFrame:
    return kpis.invoicing_phasing(master_rows(spark, data_dir), lag_days)


def approx_weekly_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.approx_weekly_distinct(master_rows(spark, data_dir, customers=False))


def approx_lead_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.approx_lead_quantiles(master_rows(spark, data_dir))


def seller_lead_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return boards.seller_lead_board(master_rows(spark, data_dir, customers=False))


def lane_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    approvals = read_distinct(spark, data_dir, "purchases", ["order_approved_at"])
    approvals = approvals.withColumn("order_approved_at", parse_ts("order_approved_at"))
    return boards.lane_stage_times(master_rows(spark, data_dir), approvals, read_table(spark, data_dir, "merchants"))


def regional_stock_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return boards.regional_stock_plan(master_rows(spark, data_dir))


def repeat_purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return boards.repeat_purchase_cohorts(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "shoppers"))


def open_orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return boards.open_orders_by_day(master_rows(spark, data_dir))


def product_fault_board(spark: SparkSession, data_dir: str, faults: dict[str, list[str]] = boards.FAULTS) -> DataFrame:
    return boards.product_fault_board(cleaned(spark, data_dir), read_distinct(spark, data_dir, "order_lines", ["product_id"]),
                                      read_table(spark, data_dir, "catalog"), faults)


def product_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last price of every product and week, and the change since it last sold."""
    return periods.product_price_moves(master_rows(spark, data_dir, customers=False))


def working_day_lead_time(spark: SparkSession, data_dir: str, regional: dict[str, list[str]] = periods.REGIONAL_HOLIDAYS) -> DataFrame:
    """Delivery time and promise of every order in working days of the customer's state."""
    return periods.working_day_lead_time(master_rows(spark, data_dir), read_table(spark, data_dir, "holidays"), regional)


def active_customer_windows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customers and sellers active over the last 4 and 13 weeks, and returning customers, from weekly sketches saved as ``weekly_sketches``.

    Other windows can be answered from the saved table without the orders.
    """
    sketches = periods.weekly_sketches(master_rows(spark, data_dir, customers=False), read_table(spark, data_dir, "shoppers"))
    path = os.path.join(out_dir or work_dir(spark, "active_customers"), "weekly_sketches")
    files.save_table(sketches, path)
    return periods.active_in_windows(spark.read.parquet(path))


def late_handover_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late orders of each customer state by their cause, the seller's hand-over or the carrier."""
    return promises.late_handover_board(master_rows(spark, data_dir))


def delivery_promise_backtest(spark: SparkSession, data_dir: str, late_percent: int = 5) -> DataFrame:
    """The delivery days that each state could have been promised from past orders, tried on the orders of each month."""
    return promises.delivery_promise_backtest(master_rows(spark, data_dir), late_percent)


def dashboard_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and save the master table once, make the board's tables from the saved copy, and return control totals.

    Writes ``master`` (Parquet), ``master_csv``, ``kpi_state``, ``kpi_month`` and ``forecast`` (CSV with header) under ``out_dir``;
    a second run replaces them. Every total is taken from a table as it was saved.
    """
    out = out_dir or work_dir(spark, "dashboard")
    master = master_etl(spark, data_dir, out)
    weeks = series.as_y(series.weekly_series(master)).select("week_end", "y")
    made = {"kpi_state": kpis.kpi_by_state(master), "kpi_month": kpis.kpi_by_month(master), "forecast": history_and_forecast(weeks)}
    saved = {name: files.save_report(df, name, out).schema for name, df in made.items()} | {"master_csv": master.schema}
    tables = {name: files.read_csv(spark, os.path.join(out, name), schema) for name, schema in saved.items()} | {"master": master}
    tables["forecast"] = tables["forecast"].filter("type = 'History'")

    def total(column: str) -> Column:
        # decimals add up to the same sum in any order
        return F.coalesce(F.sum(F.col(column).cast("decimal(28,6)")), F.lit(0))

    orders = {"kpi_state": total("total_orders"), "kpi_month": total("total_orders"), "forecast": total("order_count")}
    revenue = {"kpi_month": total("revenue"), "master": total("price"), "master_csv": total("price")}
    return reduce(DataFrame.unionByName, [
        table.agg(F.count("*").alias("row_count"), orders.get(name, F.countDistinct("order_id")).cast("long").alias("orders"),
                  revenue.get(name, F.lit(None)).cast("double").alias("revenue")).select(F.lit(name).alias("table_name"), "*")
        for name, table in tables.items()])
