"""Shards of limited size by extendible hashing: only a bucket that is too large is split on one more bit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.session import checkpoint

#: Bytes of text in a shard at most.
SHARD_BYTES = 64 << 20
#: Hash bits by which the directory can deepen in one pass; a bucket uses as many of them as it needs.
STEP = 8
#: Hash bits of a row: the first half from its key, the rest from its place in the input, so that rows of one key can be split.
BITS = 64


def hash_bits(key: Column) -> Column:
    """64 bits: 32 of the key, then 32 of the row's place."""
    own = F.xxhash64(F.monotonically_increasing_id())
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(key), 32), 32).bitwiseOR(F.shiftrightunsigned(own, 32))


def assign(docs: DataFrame, limit: int = SHARD_BYTES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(<key>, n_bytes, shard, shard_bytes): the shard of every row, named by the leading hash bits that its rows share.

    A shard holds at most ``limit`` bytes of UTF-8 text and is only as deep in the directory as that takes; the name of the shard of
    a table that needs no split is empty. Rows with the same key go together while they fit, and are dealt out among
    shards where they don't. A single text over the limit has a shard without other text. A null text has no bytes; null keys
    count as one key; repeated rows are placed each on its own; other columns are not read; an empty table gives an empty result.
    """
    rows = checkpoint(docs.select(F.col(key), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), hash_bits(F.col(key)).alias("_bits")))
    placed = []
    for depth in range(STEP, BITS + 1, STEP):
        ahead = F.shiftrightunsigned("_bits", 64 - depth)
        # at most 2**STEP rows for each bucket that was too large
        leaf = rows.groupBy(ahead.alias("_leaf")).agg(F.sum("n_bytes").alias("_size"), F.sum((F.col("n_bytes") > 0).cast("int")).alias("_texts"))
        root = F.shiftrightunsigned("_leaf", STEP)
        found = F.lit(None).cast("struct<bits:int,bytes:long>")
        for up in range(STEP + 1):  # from the leaves to the root: the last that fits is the shallowest
            total = [F.sum(c).over(Window.partitionBy(root, F.shiftrightunsigned("_leaf", up))) for c in ("_size", "_texts")]
            fits = (total[0] <= limit) | (total[1] <= 1) | F.lit(depth - up == BITS)
            found = F.when(fits, F.struct(F.lit(depth - up).alias("bits"), total[0].alias("bytes"))).otherwise(found)
        leaf = checkpoint(leaf.select("_leaf", found.alias("_found")))
        told = rows.join(leaf, ahead == F.col("_leaf"))
        name = F.substring(F.lpad(F.bin("_leaf"), depth, "0"), F.lit(1), F.col("_found.bits"))
        placed.append(told.filter("_found IS NOT NULL").select(key, "n_bytes", name.alias("shard"), F.col("_found.bytes").alias("shard_bytes")))
        if leaf.filter("_found IS NULL").isEmpty():
            break
        rows = checkpoint(told.filter("_found IS NULL").select(key, "n_bytes", "_bits"))
    return reduce(DataFrame.union, placed)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, each shard at most 64 MiB of text."""
    return assign(spark.read.parquet(f"{data_dir}/documents.parquet"))
