"""The turns of conversations in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_order(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text), sorted by conversation and turn over all partitions.

    A turn without a number comes first, turns of one number are sorted by role and text, and a null role or text is empty. Rows without
    a conv_id belong to no conversation and are left out. A long conversation is spread over several partitions.
    """
    rows = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    return rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
