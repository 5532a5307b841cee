"""Session helpers: a session set up for the jobs, and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "pairline", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with UTC clocks and adaptive execution, as the jobs expect.

    Timestamps are compared and bucketed by UTC day and hour, so the session
    time zone is pinned. Adaptive execution coalesces small shuffle partitions
    and splits skewed join partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write intermediate tables or stream checkpoints put them here.
    Where the session names none, they go to its warehouse, which all machines
    share too.
    """
    return ensure_checkpoint_dir(spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use ``spark.checkpoint.dir`` when the session names one; otherwise set ``default``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.conf.set("spark.checkpoint.dir", default)
        spark.sparkContext.setCheckpointDir(default)
        root = default
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/pairline/{name}/{uuid.uuid4().hex}"


def saved(rows: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the checkpoint folder, so that a lost executor loses none of them."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()
