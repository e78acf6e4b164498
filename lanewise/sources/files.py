"""File conversions and sinks: CSV, JSON lines, XML, Parquet.

Writers always use ``mode("overwrite")``: a rerun after a stop replaces the output and never
appends. Readers always take a declared schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lanewise.session import checkpoint, work_dir


def save_table(df: DataFrame, path: str, fmt: str = "parquet", header: bool = True,
               single_file: bool = False) -> None:
    """Write a table. ``single_file`` is for small report tables only (one writer task)."""
    out = df.coalesce(1) if single_file else df
    w = out.write.mode("overwrite")
    if fmt == "csv":
        w.option("header", header).csv(path)
    elif fmt == "json":
        w.json(path)
    else:
        w.format(fmt).save(path)


def save_report(df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Write a small report table as one CSV with header to ``<out_dir>/<name>`` and return its rows.

    By default a new folder under the shared folder takes it. The rows are computed once.
    """
    df = checkpoint(df)
    save_table(df, os.path.join(out_dir or work_dir(df.sparkSession, name), name), "csv", single_file=True)
    return df


def read_csv(spark: SparkSession, path: str, schema: T.StructType, columns: list[str] | None = None) -> DataFrame:
    """CSV with header and a declared schema; ``columns`` prunes the scan to the listed ones."""
    df = spark.read.schema(schema).option("header", True).csv(path)
    return df.select(*columns) if columns else df


def write_json_lines(df: DataFrame, path: str) -> None:
    """JSON lines (one object per line, splittable on read)."""
    df.write.mode("overwrite").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def strip_underscores(df: DataFrame) -> DataFrame:
    """Column names with every underscore removed (product_id -> productid)."""
    return df.toDF(*[c.replace("_", "") for c in df.columns])


def write_xml(df: DataFrame, path: str, root_tag: str = "Products", row_tag: str = "Item") -> None:
    df.write.mode("overwrite").format("xml").option("rootTag", root_tag).option("rowTag", row_tag).save(path)


def read_xml(spark: SparkSession, path: str, schema: T.StructType, row_tag: str = "Item") -> DataFrame:
    return spark.read.format("xml").option("rowTag", row_tag).option("ignoreSurroundingSpaces", False).schema(schema).load(path)


def renamed_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name.replace("_", ""), f.dataType, True) for f in schema.fields])
