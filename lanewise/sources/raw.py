"""Load the extracts as their source systems deliver them, each in its own format, into typed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanewise.session import checkpoint
from lanewise.sources import files
from lanewise.sources.tables import SCHEMAS

#: How each extract is delivered; all others are CSV with a header.
FORMATS = {"shoppers": "json", "catalog": "xml", "holidays": "json_arrays"}

#: CSV that keeps line ends, quotes and outer blanks inside values, and tells an empty text from a missing one.
CSV = {"header": True, "multiLine": True, "lineSep": "\n", "quote": '"', "escape": '"', "nullValue": "\\N", "emptyValue": "",
       "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

BROKEN = "_corrupt_record"


def write_csv(df: DataFrame, path: str) -> None:
    """CSV in the dialect above, in a new folder."""
    df.write.options(**{k: v for k, v in CSV.items() if k != "multiLine"} | {"emptyValue": '""'}).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, columns: list[str] | None = None) -> DataFrame:
    """CSV in the dialect above. Only the listed ``columns`` are converted; the others are skipped by the parser."""
    df = spark.read.options(**CSV).schema(schema).csv(path)
    return df.select(*columns) if columns else df


def read_json_arrays(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(rows, broken files) of a folder whose files hold one JSON array each, such as saved responses of a web service.

    No row of a file that cannot be read to its end is kept; the second table has its name and how many rows were readable.
    """
    read = spark.read.option("multiLine", True).option("recursiveFileLookup", True).option("mode", "PERMISSIVE") \
        .schema(T.StructType([*schema.fields, T.StructField(BROKEN, T.StringType())])).json(path)
    rows = checkpoint(read.select("*", F.col("_metadata.file_path").alias("_file")))  # parsed once for both tables
    broken = rows.groupBy("_file").agg(F.max(F.col(BROKEN).isNotNull()).alias("broken"), F.count(schema.fieldNames()[0]).alias("readable_rows")).filter("broken")
    return rows.join(broken, "_file", "left_anti").select(*schema.fieldNames()), broken.select(F.col("_file").alias("file"), "readable_rows")


def load_extracts(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Read every extract below ``raw_dir``, save it typed as ``<out_dir>/<name>.parquet``, and count what was saved.

    Returns (table_name, row_count, null_values, text_length, bad_files); ``<out_dir>/bad_files`` lists the broken files by name. A table
    without a readable file is saved empty, with its columns.
    """
    counts, bad = [], None
    for name, schema in SCHEMAS.items():
        path, kind = os.path.join(raw_dir, name), FORMATS.get(name)
        if kind == "json_arrays":
            rows, broken = read_json_arrays(spark, path, schema)
            broken = broken.select(F.lit(name).alias("table_name"), "*")
            bad = broken if bad is None else bad.unionByName(broken)
        elif kind == "json":
            rows = files.read_json_lines(spark, path, schema)
        elif kind == "xml":
            rows = files.read_xml(spark, path, schema)
        else:
            rows = read_csv(spark, path, schema)
        files.save_table(rows, os.path.join(out_dir, f"{name}.parquet"))
        counts.append(_counted(spark.read.schema(schema).parquet(os.path.join(out_dir, f"{name}.parquet")), name))
    bad = files.save_report(bad, "bad_files", out_dir).groupBy("table_name").agg(F.count("*").alias("bad_files"))
    total = counts[0]
    for one in counts[1:]:
        total = total.unionByName(one)
    return total.join(bad, "table_name", "left").withColumn("bad_files", F.coalesce("bad_files", F.lit(0)))


def _counted(df: DataFrame, name: str) -> DataFrame:
    def added(values):
        return F.coalesce(F.sum(sum(values, F.lit(0))), F.lit(0)).cast("long")
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.agg(F.count("*").alias("row_count"), added([F.col(c).isNull().cast("int") for c in df.columns]).alias("null_values"),
                  added([F.coalesce(F.length(c), F.lit(0)) for c in texts]).alias("text_length")).select(F.lit(name).alias("table_name"), "*")


# ---- reference SQL -------------------------------------------------------------------------

LOADED_EXTRACTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, CAST(sum({' + '.join(f'({c} IS NULL)::INT' for c in schema.fieldNames())}) AS BIGINT) AS null_values,"
    f" CAST(sum({' + '.join(f'coalesce(length({f.name}), 0)' for f in schema.fields if isinstance(f.dataType, T.StringType))}) AS BIGINT) AS text_length,"
    f" CAST({int(name == 'holidays')} AS BIGINT) AS bad_files FROM {name}" for name, schema in SCHEMAS.items())
