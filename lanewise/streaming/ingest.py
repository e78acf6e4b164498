"""Structured Streaming ingest of order headers and reviews.

Sources are folders where extract files land (``readStream`` over Parquet with the declared
schema). Every query keeps its progress in a checkpoint folder, so a restart resumes after the
last committed micro-batch and neither loses nor repeats rows.

* ``orders_dedupe_stream``: parse, drop repeated deliveries of an order (keyed state on
  ``order_id``; no watermark, because no row may be dropped for arriving late), append to a
  Parquet table through the exactly-once file sink.
* ``weekly_orders_stream`` / ``review_score_stream``: de-duplicated streaming aggregates in update
  mode; every micro-batch's changed groups are written by ``foreachBatch`` to a folder named by the
  batch id (overwriting on replay, so a re-run batch is idempotent). The current table is the
  latest version of each group.
* ``pickup_invoices``: order headers and lines meet in a stream-stream join; lines of orders that the carrier has picked up are
  appended through the exactly-once file sink and summed into one invoice per order and seller.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.timefx import parse_ts, week_end
from lanewise.operators.fusion import ORDER_TIMES
from lanewise.sources.files import save_table
from lanewise.sources.tables import SCHEMAS

ORDER_COLUMNS = ["order_id", "customer_id", "order_status", *ORDER_TIMES]


# Files a micro-batch takes at most: large enough that a backlog is drained in few batches,
# bounded so that one batch's shuffle state stays within executor memory.
FILES_PER_TRIGGER = 1000


# Streams remember every id they have seen. RocksDB keeps them on the executors' disks with bounded memory, where the default store holds
# all of them twice in the heap and copies its index for every micro-batch; a batch saves only what it changed.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",  # costs a second look-up for each id
}


def read_stream(spark: SparkSession, source_dir: str, table: str,
                files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir))


def state_partitions(spark: SparkSession) -> int:
    """Parts of a stream's state: one for each core, or the session's shuffle partitions if those are fewer.

    Every micro-batch opens and saves each part of every state, however little is in it, and executors hold all parts anyway.
    """
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(spark.sparkContext.defaultParallelism, 8))


def _run(spark: SparkSession, writer, trigger_once: bool = True):
    """Start a stream and wait for it. It keeps the parts and the store of state that it is first started with; a store that the session names is taken."""
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    settings = {"spark.sql.shuffle.partitions": state_partitions(spark)} | {k: v for k, v in STATE_STORE.items() if spark.conf.get(k, None) is None}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        q = writer.start()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    q.awaitTermination()
    return q


def without_copies(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each key of a stream, in two steps.

    The first drops copies that stand near each other in the input and keeps no state, the second all others. So of a key repeated very
    often, few rows reach the task that has the last word on it.
    """
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table([*(batch.column(k) for k in keys), pa.array(np.arange(batch.num_rows))], [*keys, "_row"])
            yield batch.take(table.group_by(keys, use_threads=False).aggregate([("_row", "min")])["_row_min"].combine_chunks())

    return rows.mapInArrow(first, rows.schema).dropDuplicates(keys)


def orders_dedupe_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                         files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Typed, de-duplicated order headers; returns the table written so far."""
    s = read_stream(spark, source_dir, "purchases", files_per_trigger)
    typed = s.select("order_id", "customer_id", "order_status", *[parse_ts(c).alias(c) for c in ORDER_TIMES])
    deduped = without_copies(typed, ["order_id"])
    _run(spark, deduped.writeStream.format("parquet").option("path", out_dir)
         .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    return spark.read.parquet(out_dir).select(*ORDER_COLUMNS)


def _versioned_sink(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))
    return write


def latest_versions(spark: SparkSession, out_dir: str, keys: list[str], values: list[str]) -> DataFrame:
    """The newest written version of every group of a versioned update sink."""
    v = spark.read.parquet(out_dir)
    return v.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values])


def weekly_orders_stream(spark: SparkSession, source_dir: str, shoppers: DataFrame, out_dir: str,
                         checkpoint_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Distinct orders per customer state and purchase week, late rows included."""
    s = read_stream(spark, source_dir, "purchases", files_per_trigger)
    o = without_copies(s.select("order_id", "customer_id", parse_ts("order_purchase_timestamp").alias("ts"))
                       .filter(F.col("ts").isNotNull()), ["order_id"])
    j = o.join(shoppers.select("customer_id", "customer_state"), "customer_id", "inner")
    agg = j.groupBy("customer_state", week_end("ts").alias("week_end")).agg(F.count(F.lit(1)).alias("orders"))
    _run(spark, agg.writeStream.outputMode("update").foreachBatch(_versioned_sink(out_dir))
         .option("checkpointLocation", checkpoint_dir))
    return latest_versions(spark, out_dir, ["customer_state", "week_end"], ["orders"])


def review_score_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Weekly review count, mean score and share of low scores (1 or 2) by review creation week."""
    s = read_stream(spark, source_dir, "reviews", files_per_trigger)
    r = without_copies(s.select("review_id", "order_id", "review_score", parse_ts("review_creation_date").alias("ts"))
                       .filter(F.col("ts").isNotNull()), ["review_id", "order_id"])
    agg = r.groupBy(week_end("ts").alias("week_end")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score"),
        F.avg(F.when(F.col("review_score") <= 2, 1.0).otherwise(0.0)).alias("low_share"))
    _run(spark, agg.writeStream.outputMode("update").foreachBatch(_versioned_sink(out_dir))
         .option("checkpointLocation", checkpoint_dir))
    return latest_versions(spark, out_dir, ["week_end"], ["reviews", "avg_score", "low_share"])


def pickup_invoices(spark: SparkSession, orders_dir: str, lines_dir: str, out_dir: str, checkpoint_dir: str,
                    files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """(order_id, seller_id, invoice_time, items, amount): one invoice per order and seller from the time the carrier picked the order up.

    Headers and lines may arrive in any order and however late, so the join keeps both sides without a time limit. Picked-up lines are
    appended to ``<out_dir>/lines``. The invoices are summed from them and replace ``<out_dir>/invoices``, so a restart neither loses nor
    repeats one.
    """
    picked = read_stream(spark, orders_dir, "purchases", files_per_trigger) \
        .select("order_id", parse_ts("order_delivered_carrier_date").alias("invoice_time")).filter(F.col("invoice_time").isNotNull())
    lines = read_stream(spark, lines_dir, "order_lines", files_per_trigger)
    met = without_copies(lines, lines.columns).join(without_copies(picked, picked.columns), "order_id")
    met = met.select("order_id", "seller_id", "invoice_time", "price", "freight_value")
    _run(spark, met.writeStream.format("parquet")
         .option("path", os.path.join(out_dir, "lines")).option("checkpointLocation", checkpoint_dir).outputMode("append"))
    sums = spark.read.schema(met.schema).parquet(os.path.join(out_dir, "lines")).groupBy("order_id", "seller_id", "invoice_time") \
        .agg(F.count("*").alias("items"), F.sum(F.col("price") + F.col("freight_value")).alias("amount"))
    # headers of one order that name different times each meet all its lines: the first time counts
    first = F.min(F.struct("invoice_time", "items", "amount")).alias("first")
    save_table(sums.groupBy("order_id", "seller_id").agg(first).select("order_id", "seller_id", "first.*"), os.path.join(out_dir, "invoices"))
    return spark.read.parquet(os.path.join(out_dir, "invoices"))
