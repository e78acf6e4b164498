"""Incremental maintenance of the master table as order and line extracts arrive in batches.

State folder layout::

    staged_purchases/batch_id=<b>/   raw order rows of each batch (overwritten on replay)
    staged_lines/batch_id=<b>/       raw line rows of each batch
    again/batch_id=<b>/              orders of the batch that earlier batches mention, by the hash of their id
    rows/batch_id=<b>/               master rows of the orders that the batch mentions
    weeks/batch_id=<b>/              weekly features of the purchase weeks of those orders
    progress/batch_id=<b>/           commit marker, written after the batch is merged

Merge of one batch, by line key (``order_id``, ``order_item_id``):

1. The orders the batch mentions (in its order rows or its line rows) are recomputed from every
   staged row of theirs, late and repeated rows included; a master row depends only on its own
   order's rows, its customer and the holidays, so this gives their final rows. Of earlier batches
   only the rows of orders that are mentioned again are joined.
2. The recomputed rows are saved beside those of earlier batches and replace the rows that those
   have of the same orders. No saved row is written again.
3. The weekly features of the purchase weeks of those orders are recomputed over the current rows (a
   week's features depend only on that week's rows, so other weeks stay valid).

``version`` counts the merges before a batch's own: of an order or a week, the highest version is the current one. A batch
without a commit marker is not read, and a replay overwrites what it left. So the table after any sequence of batches equals
the batch job on the union of their rows.

Orders are told apart by a hash of their id. Two orders that share one are recomputed together, which changes neither.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from lanewise.functions.timefx import week_end
from lanewise.operators import fusion
from lanewise.sources.tables import SCHEMAS

ROWS = """order_id string, customer_id string, order_purchase_timestamp timestamp, order_delivered_carrier_date timestamp,
    order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp, order_item_id int, product_id string, seller_id string,
    shipping_limit_date string, price double, freight_value double, customer_zip_code_prefix string, customer_city string, customer_state string,
    lead_time_days long, estimated_lead_time_days long, days_diff_estimated long, is_late int, holidays_in_transit long, week_end date, version int"""
AGAIN = "order_hash long, version int"
WEEKS = """week_end date, weekly_active_sellers long, weekly_active_customers long, weekly_product_variety long, weekly_gmv double,
    weekly_avg_basket_size double, weekly_avg_price double, weekly_avg_freight_value double, version int"""
# Orders mentioned again whose hashes may be broadcast, some 30 bytes each.
BROADCAST_ORDERS = 3_000_000


def _read(spark, path, table):
    """Declared columns only (a ``batch_id`` partition column of the folder is left out)."""
    return spark.read.schema(SCHEMAS[table]).parquet(path).select(*SCHEMAS[table].fieldNames())


def _marked(spark: SparkSession, folder: str) -> set[int]:
    """Batch ids with a marker under ``folder``."""
    try:
        rows = spark.read.parquet(folder).select("batch_id").distinct().collect()
    except AnalysisException:
        return set()
    return {int(r[0]) for r in rows}


def _mark(spark: SparkSession, folder: str, batch_id: int) -> None:
    spark.range(1).select(F.lit(True).alias("done")).write.mode("overwrite") \
        .parquet(os.path.join(folder, f"batch_id={int(batch_id)}"))


def committed_batches(spark: SparkSession, state_dir: str) -> set[int]:
    """Batch ids whose merge completed (the progress markers)."""
    return _marked(spark, os.path.join(state_dir, "progress"))


def _saved(spark: SparkSession, folder: str, schema: str | T.StructType, batches: set[int]) -> DataFrame:
    """What the listed batches saved in ``folder``."""
    schema = T.StructType([*(T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields, T.StructField("batch_id", T.IntegerType())])
    if not batches:
        return spark.createDataFrame([], schema).drop("batch_id")
    return spark.read.schema(schema).parquet(folder).filter(F.col("batch_id").isin(sorted(batches))).drop("batch_id")


def _order() -> Column:
    return F.xxhash64("order_id")


def _few(hashes: DataFrame) -> DataFrame:
    """Broadcast in joins unless there are too many: then Spark chooses."""
    return F.broadcast(hashes) if hashes.count() <= BROADCAST_ORDERS else hashes


def _current(spark: SparkSession, state_dir: str, batches: set[int]) -> DataFrame:
    """Current master rows with their purchase week, without weekly features."""
    rows = _saved(spark, os.path.join(state_dir, "rows"), ROWS, batches)
    again = _few(_saved(spark, os.path.join(state_dir, "again"), AGAIN, batches)).alias("again")
    replaced = (_order() == F.col("again.order_hash")) & (F.col("again.version") > F.col("rows.version"))
    return rows.alias("rows").join(again, replaced, "left_anti").select(*fusion.MASTER_COLUMNS, "week_end")


def merge_batch(spark: SparkSession, state_dir: str, batch_id: int, purchases: DataFrame, lines: DataFrame,
                shoppers: DataFrame, holidays: DataFrame) -> None:
    """Stage one batch and merge the master rows of the orders it mentions by line key."""
    b, done = int(batch_id), committed_batches(spark, state_dir)
    if b in done:
        return
    version = F.lit(len(done)).alias("version")

    def save(df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(os.path.join(state_dir, name, f"batch_id={b}"))

    staged = {"staged_purchases": (purchases, SCHEMAS["purchases"]), "staged_lines": (lines, SCHEMAS["order_lines"])}
    new, old = [], []
    for name, (df, schema) in staged.items():
        save(df.select(*schema.fieldNames()), name)
        new.append(_saved(spark, os.path.join(state_dir, name), schema, {b}))
        old.append(_saved(spark, os.path.join(state_dir, name), schema, done))
    ids = [df.select(_order().alias("order_hash"), F.lit(fresh).alias("fresh")) for dfs, fresh in ((new, True), (old, False)) for df in dfs]
    save(reduce(DataFrame.unionByName, ids).groupBy("order_hash").agg(F.min("fresh").alias("all"), F.max("fresh").alias("any"))
         .filter(F.col("any") & ~F.col("all")).select("order_hash", version), "again")
    again = _few(_saved(spark, os.path.join(state_dir, "again"), AGAIN, {b}))
    p, li = [n.unionByName(o.join(again, _order() == again["order_hash"], "left_semi")) for n, o in zip(new, old)]
    save(fusion.master_base(p, li, shoppers, holidays).withColumn("week_end", week_end("order_purchase_timestamp")).select("*", version), "rows")

    # one value per calendar week touched: bounded by the date span, not by the rows
    weeks = [r[0] for r in _saved(spark, os.path.join(state_dir, "rows"), ROWS, {b}).select("week_end").distinct().collect()]
    touched = _current(spark, state_dir, done | {b}).filter(F.col("week_end").isin(weeks))
    save(fusion.weekly_activity(touched, prefix="weekly_").select("*", version), "weeks")
    _mark(spark, os.path.join(state_dir, "progress"), b)


def read_master(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current master table (same columns as the batch ETL)."""
    done = committed_batches(spark, state_dir)
    weeks = _saved(spark, os.path.join(state_dir, "weeks"), WEEKS, done).groupBy("week_end") \
        .agg(F.max_by(F.struct(*fusion.WEEKLY_COLUMNS), "version").alias("w")).select("week_end", "w.*")
    return _current(spark, state_dir, done).join(F.broadcast(weeks), "week_end", "left").select(*fusion.MASTER_COLUMNS, *fusion.WEEKLY_COLUMNS)


def _batch_ids(spark: SparkSession, folder: str) -> set[int]:
    """Batch ids of the ``batch_id=<b>`` folders under ``folder`` (file listing only)."""
    try:
        files = spark.read.parquet(folder).inputFiles()
    except AnalysisException:
        return set()
    out = set()
    for f in files:
        for part in f.split("/"):
            if part.startswith("batch_id="):
                out.add(int(part.split("=", 1)[1]))
    return out


def _batch(spark: SparkSession, landing_dir: str, table: str, b: int) -> DataFrame:
    try:
        return _read(spark, os.path.join(landing_dir, table, f"batch_id={b}"), table)
    except AnalysisException:
        return spark.createDataFrame([], SCHEMAS[table])


def merge_landed_batches(spark: SparkSession, landing_dir: str, state_dir: str, shoppers: DataFrame,
                         holidays: DataFrame) -> DataFrame:
    """Merge every landed batch not yet committed, in batch order, then return the master table.

    ``landing_dir`` holds ``purchases/batch_id=<b>`` and ``order_lines/batch_id=<b>`` folders.
    """
    done = committed_batches(spark, state_dir)
    ids = _batch_ids(spark, os.path.join(landing_dir, "purchases")) | \
        _batch_ids(spark, os.path.join(landing_dir, "order_lines"))
    for b in sorted(ids - done):
        merge_batch(spark, state_dir, b, _batch(spark, landing_dir, "purchases", b),
                    _batch(spark, landing_dir, "order_lines", b), shoppers, holidays)
    return read_master(spark, state_dir)
