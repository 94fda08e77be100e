"""Spark session defaults and the shared folders jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Output tables go here when the caller names no folder; otherwise they go
# under the cluster's shared checkpoint folder.
OUTPUT_DIR_CONF = "ledgerloom.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "ledgerloom",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings these jobs are planned for.

    Adaptive execution re-plans joins from runtime sizes, coalesces small
    shuffle partitions and splits skewed ones; the tables carry hot keys
    (one product on a tenth of all lines, one account with 3% of payments),
    so skew handling stays on.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it has to be visible to every executor).
    In a local session without the setting, a fresh folder is made under the
    system temp directory and registered, so tests and local runs work.
    """
    current = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not current:
        current = spark.sparkContext.getConf().get(CHECKPOINT_DIR_CONF, None)
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder that "
            "every executor can reach")
    current = tempfile.mkdtemp(prefix="ledgerloom-")
    spark.conf.set(CHECKPOINT_DIR_CONF, current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder."""
    shared_dir(spark)
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by jobs that name no output folder."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root
    return os.path.join(shared_dir(spark), "tables")


def new_run_dir(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """A fresh, never-before-used folder for one run of one job.

    Jobs never overwrite: every run writes below its own folder, so nothing
    written earlier is ever deleted.
    """
    base = output_dir or output_root(spark)
    return os.path.join(base, job, f"run-{uuid.uuid4().hex[:16]}")
