"""Files that tasks write and read themselves, in the folder all executors share."""

from __future__ import annotations

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from marketlens.session import new_output_dir


def new_folder(spark: SparkSession, job: str) -> str:
    """The URI of a fresh folder under ``spark.checkpoint.dir``."""
    uri = new_output_dir(spark, job)
    fs, path = located(uri)
    fs.create_dir(path, recursive=True)
    return uri


def located(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a URI (local, HDFS or an object store) and the path in it."""
    return pafs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read from there.

    Used where a table is read more than once: it is computed once, its
    lineage ends there, and it outlives any executor.
    """
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
