"""ETL jobs: the master table, row accounting, order validation, conversions, attachments.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the extracts as
``<name>.parquet``; jobs that must save output take ``out_dir`` and default to a fresh folder
under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lanewise.operators import fusion, profiling
from lanewise.session import checkpoint, work_dir
from lanewise.sources import files
from lanewise.sources import holidays as calendar
from lanewise.sources.tables import SCHEMAS, read_distinct, read_table


def master_rows(spark: SparkSession, data_dir: str, customers: bool = True) -> DataFrame:
    """Lazy delivered item-grain master rows (no weekly features) straight from the extracts.

    Jobs that use no customer column pass ``customers=False`` and are spared the join.
    """
    return fusion.master_base(read_table(spark, data_dir, "purchases"),
                              read_table(spark, data_dir, "order_lines"),
                              read_table(spark, data_dir, "shoppers") if customers else None,
                              read_table(spark, data_dir, "holidays"))


def ordered_rows(spark: SparkSession, data_dir: str, customers: bool = False) -> DataFrame:
    """Id and purchase time of the orders in the master, for jobs that only count them; with ``customers`` their state, too."""
    return fusion.ordered_rows(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "order_lines"),
                               read_table(spark, data_dir, "shoppers") if customers else None)


def build_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows with the weekly business features.

    The base rows are checkpointed to the shared folder first: both the weekly aggregate and the
    final join read them, and recomputing two shuffled joins costs more than one write.
    """
    base = checkpoint(master_rows(spark, data_dir))
    return fusion.add_weekly_features(base)


def master_etl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole ETL: fuse, clean, add features, save as Parquet and CSV; returns the saved table.

    Writes ``<out>/master`` (Parquet), ``<out>/master_csv`` (CSV with header) and
    ``<out>/filter_report`` (rows dropped by the delivered filter). Reruns overwrite. The tables are fused once; the
    report's rows are counted on the way.
    """
    out, counts = out_dir or work_dir(spark, "master_etl"), Observation()
    base = checkpoint(fusion.master_base(*[read_table(spark, data_dir, t) for t in ("purchases", "order_lines", "shoppers", "holidays")], counts))
    report = spark.createDataFrame([counts.get], "fused_rows long, delivered_rows long, kept_rows long") \
        .withColumn("dropped_rows", F.col("fused_rows") - F.col("kept_rows"))
    files.save_table(report, os.path.join(out, "filter_report"), "csv", single_file=True)
    master = fusion.add_weekly_features(base)
    files.save_table(master, os.path.join(out, "master"), "parquet")
    saved = spark.read.parquet(os.path.join(out, "master"))
    files.save_table(saved, os.path.join(out, "master_csv"), "csv")
    return saved


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """National holidays computed for every year the orders span, side by side with the extract.

    ``computed`` marks rows the calendar rules give, ``listed`` rows the holiday extract holds;
    a row with only one flag is a holiday the other source lacks.
    """
    years = calendar.order_years(read_table(spark, data_dir, "purchases"))
    return calendar.reconcile(calendar.national_holidays(years), read_table(spark, data_dir, "holidays"), years)


def filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows after fusion, after the delivered filter, after dropping rows lacking times."""
    return fusion.filter_report(read_table(spark, data_dir, "purchases"),
                                read_table(spark, data_dir, "order_lines"))


def order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with each of their reviews (left join, fan-out kept)."""
    return profiling.order_reviews(read_distinct(spark, data_dir, "purchases", ["order_status"]),
                                   read_distinct(spark, data_dir, "reviews", ["review_score", "review_creation_date"]))


def fractional_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders: delivery and delay in fractional days, late flag."""
    orders = read_distinct(spark, data_dir, "purchases", [
        "order_status", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"])
    return profiling.fractional_delay(fusion.coerce_order_times(orders))


def quarantine_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Failed checks per order; writes the typed passing orders to ``orders`` and the failing ones to ``quarantine``."""
    raw = read_distinct(spark, data_dir, "purchases")
    q = profiling.quarantine_checks(raw, read_table(spark, data_dir, "shoppers"))
    out = out_dir or work_dir(spark, "quarantine_orders")
    files.save_table(q, os.path.join(out, "quarantine"))
    saved_q = spark.read.parquet(os.path.join(out, "quarantine"))
    files.save_table(profiling.passing_orders(raw, saved_q), os.path.join(out, "orders"))
    return saved_q


def export_shoppers_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customer extract written as JSON lines and read back with the declared schema."""
    src = read_table(spark, data_dir, "shoppers")
    path = os.path.join(out_dir or work_dir(spark, "shoppers_json"), "shoppers")
    files.write_json_lines(src, path)
    return files.read_json_lines(spark, path, SCHEMAS["shoppers"])


def export_products_xml(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Product extract written as XML (root Products, rows Item), underscores removed from names."""
    src = files.strip_underscores(read_table(spark, data_dir, "catalog"))
    path = os.path.join(out_dir or work_dir(spark, "products_xml"), "products")
    files.write_xml(src, path, "Products", "Item")
    return files.read_xml(spark, path, files.renamed_schema(SCHEMAS["catalog"]), "Item")


# ---- reference SQL -------------------------------------------------------------------------

EXPORT_SHOPPERS_JSON_SQL = """SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city,
       customer_state FROM shoppers"""

EXPORT_PRODUCTS_XML_SQL = "SELECT " + ", ".join(
    f"{c} AS {c.replace('_', '')}" for c in SCHEMAS["catalog"].fieldNames()) + " FROM catalog"
