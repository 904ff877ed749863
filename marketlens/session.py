"""Session settings and the shared folder where jobs write their tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def recommended_builder(master: str = "local[*]", shuffle_partitions: int = 8):
    """A builder with the settings the jobs are designed for.

    Adaptive execution stays on so shuffle partitions are coalesced and skewed
    joins split at run time; the session zone is UTC so calendar functions on
    zone-less timestamps are stable. Checkpoints of intermediate tables are
    removed by Spark once their DataFrame is gone. Streaming state (the keys seen by the
    deduplicating feeds) lives in RocksDB on executor disks, not the heap.
    """
    return (
        SparkSession.builder.master(master)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write their clean tables and stream checkpoints under it so that the
    output survives the loss of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder"
            )
        # A single-machine session has no cluster to share with: a fresh
        # private folder is enough.
        root = tempfile.mkdtemp(prefix="marketlens-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/marketlens/{job}/{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return a DataFrame
    reading it, cutting the lineage.

    Used for small intermediate tables that a job reads several times (the
    per-value counts of a rank test, one row per experiment participant), so
    they are computed once; the files survive the loss of any executor.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
