"""Small helpers shared by the analysis jobs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import new_output_dir
from marketlens.sources import read_raw, write_report


def ratio(a: Column | str, b: Column | str) -> Column:
    """a / b as double; NULL when b is 0 or NULL."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.try_divide(a.cast("double"), b.cast("double"))


def month_start(col: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col), "month")


def write_clean_and_quarantine(
    spark: SparkSession,
    job: str,
    clean: DataFrame,
    quarantine: DataFrame,
    out_dir: str | None,
    partition_by: tuple[str, ...] = (),
    shared: DataFrame | None = None,
) -> DataFrame:
    """Write an ingest job's clean table and its quarantine (rows with a
    ``reason``), then return the clean table as read back from storage.

    ``shared`` is the tagged table both outputs are filtered from; it is kept
    (memory, spilling to disk) across the two writes so the raw scan and its
    shuffles run once.

    Reading the written table back cuts the lineage: later jobs start from
    the files, not from a recomputation of the raw scan.
    """
    out_dir = out_dir or new_output_dir(spark, job)
    if partition_by:  # few files per partition; Spark splits a large one among tasks
        clean = clean.hint("rebalance", *partition_by)
    if shared is not None:
        shared.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_report(quarantine, f"{out_dir}/quarantine")
        write_report(clean, f"{out_dir}/clean", partition_by=partition_by)
    finally:
        if shared is not None:
            shared.unpersist()
    # A partitioned table without rows has no files to take a schema from.
    back = spark.read.schema(clean.schema).parquet(f"{out_dir}/clean")
    return back.select(*clean.columns)


def raw(spark: SparkSession, src_dir: str, name: str) -> DataFrame:
    return read_raw(spark, src_dir, name)
