"""Partitioned tables that are brought up to date without loading everything again.

A table folder holds ``data/version=N/<partition>=.../`` and ``commits/version=N``, a small table of which version
each partition stands in. An update writes new versions of the partitions it touches, then the commit. Files are never changed or removed:
readers keep seeing the table they opened, and an update that fails on the way leaves no trace but unused files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from marketlens.operators.dedupe import one_per_key


def _commit(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest commit: one row per partition with its version; None without a table."""
    try:
        commits = spark.read.parquet(f"{path}/commits")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return commits.filter(F.col("committed") == commits.agg(F.max("committed")).first()[0])


def read_versions(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The current rows of a table written by :func:`merge_rows`; other versions are pruned by their folders.

    Without ``schema`` it is taken from the files, which a table that never had a row lacks.
    """
    commit = _commit(spark, path)
    if commit is None:
        raise FileNotFoundError(f"{path} holds no committed table")
    partition = next(c for c in commit.columns if c not in ("version", "committed"))
    kind = commit.schema[partition].dataType
    current = F.lit(False)
    for value, version in commit.select(partition, "version").collect():
        current = current | ((F.col("version") == version) & F.col(partition).eqNullSafe(F.lit(value).cast(kind)))
    reader = spark.read if schema is None else spark.read.schema(StructType([*schema.fields, StructField("version", IntegerType())]))
    return reader.parquet(f"{path}/data").withColumn(partition, F.col(partition).cast(kind)).filter(current).drop("version")


def merge_rows(delivery: DataFrame, path: str, keys: Sequence[str], partition: str) -> int:
    """Add a delivery's rows to the table in ``path``, replacing those with equal keys; returns the new version.

    The table is made if there is none. Only partitions with delivered rows are read and written. A key must
    stay in its partition for life, as an order stays in the month it was made in. Rows of one delivery
    with equal keys are copies. Applying a delivery again changes no row. One update runs at a time.
    """
    spark = delivery.sparkSession
    rows = one_per_key(delivery, keys)
    touched = [r[0] for r in rows.select(partition).distinct().collect()]
    inside = F.coalesce(F.col(partition).isin([v for v in touched if v is not None]), F.lit(None in touched))
    commit, version = _commit(spark, path), 1
    now = rows.select(partition).distinct()
    if commit is not None:
        version = commit.first()["committed"] + 1
        old = read_versions(spark, path, delivery.schema).filter(inside)
        rows = rows.unionByName(old.join(rows.select(*keys), list(keys), "left_anti"))
    now = now.withColumn("version", F.lit(version))
    rows.hint("rebalance", partition).write.partitionBy(partition).parquet(f"{path}/data/version={version}")
    if commit is not None:
        now = now.unionByName(commit.filter(~inside).select(partition, "version"))
    now.coalesce(1).write.parquet(f"{path}/commits/committed={version}")
    return version
