"""Declared schemas of the raw marketplace extracts and their loader.

Every extract is read with a declared schema (no inference). Timestamps arrive as strings and are
parsed by the operators, so that unparseable values become NULL instead of failing the read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lanewise.session import ensure_utc

S, I, D = T.StringType(), T.IntegerType(), T.DoubleType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "purchases": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S)),
    "order_lines": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D)),
    "shoppers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S)),
    "catalog": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
        ("product_description_lenght", I), ("product_photos_qty", I), ("product_weight_g", I),
        ("product_length_cm", I), ("product_height_cm", I), ("product_width_cm", I)),
    "merchants": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S)),
    "reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", S), ("review_answer_timestamp", S)),
    "holidays": _schema(("date", S), ("localName", S), ("name", S)),
    "term_dictionary": _schema(("term_pt", S), ("term_en", S)),
}

# Columns that identify a row. Rows equal in these columns are exact copies of one another, so a
# projection that keeps these columns is free of copies exactly when the rows are.
COPY_KEYS: dict[str, list[str]] = {
    "purchases": ["order_id"],
    "order_lines": ["order_id", "order_item_id"],
    "reviews": ["order_id", "review_id"],
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one extract (``<data_dir>/<name>.parquet``) with its declared schema, rows as stored."""
    ensure_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(data_dir, f"{name}.parquet"))


def distinct_rows(df: DataFrame, name: str, columns: list[str] | None = None) -> DataFrame:
    """Drop exact copies of rows, optionally keeping only ``columns`` (key columns always kept).

    Copies share their key columns, so the projection of key + any columns is itself free of
    copies exactly when the rows are: projecting first lets column pruning reach the scan.
    The de-duplication is a plain ``distinct``: its partial aggregate collapses copies inside
    every map task before the shuffle, so even one group of copies holding a large share of the
    rows sends at most one row per map task to its reducer. Later joins shuffle on their own
    keys, where adaptive execution can split a hot key.
    """
    keys = COPY_KEYS.get(name)
    if columns is not None:
        df = df.select(*(keys or []), *[c for c in columns if c not in (keys or [])])
    return df.distinct()


def read_distinct(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read an extract and drop exact copies of rows (optionally of the listed columns only)."""
    return distinct_rows(read_table(spark, data_dir, name), name, columns)
