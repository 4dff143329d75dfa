"""Session settings the library relies on, and where durable scratch data goes."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All calendar arithmetic (dates, weeks, months, hours) is defined in UTC.

    Sets the session time zone, and lets JSON objects repeat a key, which is
    valid JSON; other settings, such as adaptive execution
    (on by default and relied on for skew splitting and runtime broadcast),
    are left as the session has them.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, stream sinks and lineage cuts live here, so they
    survive the loss of any executor.  When the session names no such
    folder, one is set below the session's warehouse directory (where Spark
    keeps managed tables, so a shared location on a cluster).
    """
    sc = spark.sparkContext
    root = (spark.conf.get("spark.checkpoint.dir", None)
            or sc.getConf().get("spark.checkpoint.dir", None)
            or sc.getCheckpointDir())
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_tidemark_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tidemark/{job}/{uuid.uuid4().hex}"
