"""Exploration jobs: merged item rows with reviews, delivery statistics, profiles, customer boards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import profiling
from lanewise.operators.fusion import coerce_order_times
from lanewise.sources.tables import read_distinct, read_table

RAW_TABLES = ["purchases", "order_lines", "shoppers", "catalog", "merchants", "reviews", "holidays",
              "term_dictionary"]


def explore_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, their orders and customers (inner) and the orders' reviews (left), copies removed."""
    orders = read_distinct(spark, data_dir, "purchases", [
        "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
        "order_estimated_delivery_date"])
    return profiling.explore_rows(coerce_order_times(orders),
                                  read_distinct(spark, data_dir, "order_lines", ["price"]),
                                  read_table(spark, data_dir, "shoppers"),
                                  read_distinct(spark, data_dir, "reviews", ["review_score"]))


def monthly_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.monthly_gmv(explore_rows(spark, data_dir))


def state_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.state_stats(explore_rows(spark, data_dir))


def late_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.late_overview(explore_rows(spark, data_dir))


def state_spotlight(spark: SparkSession, data_dir: str, states=("SP", "RJ")) -> DataFrame:
    return profiling.state_spotlight(explore_rows(spark, data_dir), states)


def review_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.review_distribution(explore_rows(spark, data_dir))


def lead_by_score_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.lead_by_score_box(explore_rows(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of every raw extract, rows as stored."""
    return profiling.null_profile({t: read_table(spark, data_dir, t) for t in RAW_TABLES})


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the numeric columns of order lines and products, rows as stored."""
    return profiling.describe_numeric({
        t: (read_table(spark, data_dir, t), cols) for t, cols in profiling.DESCRIBE_COLUMNS.items()})


def order_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.order_frequency(read_distinct(spark, data_dir, "purchases", ["customer_id"]),
                                     read_table(spark, data_dir, "shoppers"))


def customer_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.customer_board(read_distinct(spark, data_dir, "purchases", ["customer_id"]),
                                    read_distinct(spark, data_dir, "order_lines", ["price", "freight_value"]),
                                    read_table(spark, data_dir, "shoppers"),
                                    read_distinct(spark, data_dir, "reviews", ["review_score"]))
