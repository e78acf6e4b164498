"""Distributed exact order statistics.

``percentile`` buffers every value of a group in one task. Here quantiles are read off a value
histogram instead: rows are first counted per (group, value) with a map-side partial aggregate,
so the work grows with the number of *distinct* values, not with the row count, and a hot group
never sends its raw rows to one task.

Ranks are running counts over the sorted distinct values. A window over a whole group would
still sort all distinct values of a hot group in one task, so each group's value range is cut
into ``SPLITS`` ordered sub-ranges at approximate quantiles of its distinct values: running
counts are taken per (group, sub-range), in parallel, and each sub-range is shifted by the
count of the sub-ranges before it (a prefix sum over groups x ``SPLITS`` rows). The
approximation only balances the work; the ranks and quantiles are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.session import checkpoint

# Ordered sub-ranges per group for the rank computation.
SPLITS = 64
# Groups whose split points (SPLITS - 1 numbers each) and sub-range offsets may be broadcast.
BROADCAST_GROUPS = 10_000


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL (a NULL group is a group too)."""
    r = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def value_histogram(df: DataFrame, keys: list[str], value: str, splits: int = SPLITS) -> DataFrame:
    """(keys, v, cnt, lo, hi, n): each distinct non-null value with its 1-based rank range."""
    hist = (df.filter(F.col(value).isNotNull())
            .groupBy(*keys, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("cnt")))
    hist = checkpoint(hist)  # read several times below; the rows behind it are computed once
    gk = list(keys)
    if not gk:
        hist = hist.withColumn("_g", F.lit(0))
        gk = ["_g"]
    probs = [i / splits for i in range(1, splits)]
    # Split points are fixed once (checkpointed) so every use of the sub-range sees the same cut.
    bounds = checkpoint(hist.groupBy(*gk).agg(F.percentile_approx("v", probs, 10_000).alias("_b")))
    groups = bounds.count()
    x = _join_null_safe(hist, F.broadcast(bounds) if groups <= BROADCAST_GROUPS else bounds, gk)
    x = x.withColumn("_s", F.size(F.filter("_b", lambda t: t < F.col("v")))).drop("_b")
    sub = x.groupBy(*gk, "_s").agg(F.sum("cnt").alias("_t"))
    earlier = Window.partitionBy(*gk).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    sub = (sub.withColumn("_off", F.coalesce(F.sum("_t").over(earlier), F.lit(0)))
           .withColumn("n", F.sum("_t").over(Window.partitionBy(*gk))).drop("_t"))
    run = F.sum("cnt").over(Window.partitionBy(*gk, "_s").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
    x = x.withColumn("_run", run)
    # one row per (group, sub-range): joined on both, so a hot group stays spread over its sub-ranges
    out = _join_null_safe(x, F.broadcast(sub) if groups <= BROADCAST_GROUPS else sub, [*gk, "_s"])
    out = (out.withColumn("hi", F.col("_off") + F.col("_run"))
           .withColumn("lo", F.col("hi") - F.col("cnt") + 1))
    return out.select(*keys, "v", "cnt", "lo", "hi", "n")


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                    hist: DataFrame | None = None) -> DataFrame:
    """Quantiles by linear interpolation at 0-based position p*(n-1) of the sorted values.

    Returns one row per group with a column per entry of ``probs`` (name -> p). ``hist`` is a
    :func:`value_histogram` of ``df`` already at hand.
    """
    hist = value_histogram(df, keys, value) if hist is None else hist
    aggs = []
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        k0 = F.floor(pos) + 1
        k1 = F.ceil(pos) + 1
        aggs += [
            F.max(F.when((F.col("lo") <= k0) & (k0 <= F.col("hi")), F.col("v"))).alias(f"_{name}_0"),
            F.max(F.when((F.col("lo") <= k1) & (k1 <= F.col("hi")), F.col("v"))).alias(f"_{name}_1"),
            F.max(pos - F.floor(pos)).alias(f"_{name}_f"),
        ]
    q = hist.groupBy(*keys).agg(*aggs)
    return q.select(*keys, *[
        (F.col(f"_{n}_0") + F.col(f"_{n}_f") * (F.col(f"_{n}_1") - F.col(f"_{n}_0"))).cast("double").alias(n)
        for n in probs])
