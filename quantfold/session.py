"""Session helpers: a local session for tests and tools, and the shared folder jobs write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(
    cores: int = 8, shuffle_partitions: int | None = None, app: str = "quantfold", conf: dict | None = None
) -> SparkSession:
    """A local session with the settings the jobs are tuned for (AQE on, UI off)."""
    parts = shuffle_partitions or cores
    builder = SparkSession.builder
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder jobs write their tables to.

    It is ``spark.checkpoint.dir`` when the session names one (the checkpoint
    directory set on the context counts too).  Otherwise a folder below the
    SQL warehouse is used and registered as the checkpoint directory, since the
    warehouse is shared storage wherever tables are.  Jobs write their bar
    tables, store versions, run records and stream checkpoints below it, so
    that every executor and a restarted driver see them.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    ckpt = sc.getCheckpointDir()
    if conf_dir:
        base = conf_dir.rstrip("/")
    elif ckpt:
        # setCheckpointDir appends a random sub-folder; write next to it.
        base = ckpt.rstrip("/").rsplit("/", 1)[0]
    else:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_quantfold"
    if not ckpt:
        sc.setCheckpointDir(f"{base}/checkpoints")
    return base


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job below the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of every query in the block as soon as it ends.

    Spark keeps them until its driver collects garbage, so a job of many steps fills the disk
    with those of steps long done.  For steps that are saved or checkpointed when they are
    made: a table that is used again has to be computed again.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)
