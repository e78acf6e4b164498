"""Session helpers: pinned time zone, shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "lanewise", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the library.

    The raw extracts carry zone-less UTC timestamps, so the session zone is pinned to UTC.
    AQE is on so that shuffle partitions are coalesced and skewed joins split at run time.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """The extracts hold UTC wall-clock strings; parse and label them in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share: the context's checkpoint folder, or ``spark.checkpoint.dir``.

    Where neither is set, a single-process session (master ``local`` or ``local[...]``) gets a
    temporary folder of its own; on a cluster that is an error, since executors would not see it.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("no shared folder: set spark.checkpoint.dir")
        base = tempfile.mkdtemp(prefix="run-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for job output under the shared folder, so it survives the loss of executors."""
    return f"{shared_dir(spark)}/lanewise-out/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(df):
    """Cut lineage with a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
