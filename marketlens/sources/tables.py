"""Readers, writers and SQL over named views."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlens.sources.schemas import RAW_SCHEMAS


def load_table(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    **options,
) -> DataFrame:
    """Read a Parquet or CSV table.

    CSV has no types of its own, so it needs a schema, and a malformed row
    fails the read instead of turning into NULLs.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        if schema is None:
            raise ValueError("reading CSV needs a declared schema")
        options = {"header": "true", "mode": "FAILFAST", **options}
    if schema is not None:
        reader = reader.schema(schema)
    return reader.options(**options).load(path)


def table_path(src_dir: str, name: str) -> str:
    return f"{src_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, src_dir: str, name: str) -> DataFrame:
    """Read one raw input table of ``src_dir`` with its declared schema."""
    return load_table(spark, table_path(src_dir, name), schema=RAW_SCHEMAS[name])


def write_report(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Iterable[str] = (),
    mode: str = "errorifexists",
    **options,
) -> str:
    """Write a result table as Parquet or CSV, optionally partitioned.

    Partitioned output lets later readers prune whole folders by the
    partition columns.
    """
    partition_by = list(partition_by)
    writer = df.write.format(fmt).mode(mode)
    if fmt == "csv":
        options = {"header": "true", **options}
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.options(**options).save(path)
    return path


def run_sql(
    spark: SparkSession,
    text: str,
    views: Mapping[str, DataFrame],
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a parameterised SQL question over DataFrames registered as views.

    Named parameters (``:name``) are bound by Spark, never pasted into the
    text, so values cannot change the query's shape. The names hold for this
    question only: temporary views of the session are the same afterwards.
    """
    own = {
        name: spark.table(name)
        for name in views
        if spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary
    }
    try:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return spark.sql(text, args=dict(args or {}))
    finally:
        for name in views:
            spark.catalog.dropTempView(name)
        for name, df in own.items():
            df.createOrReplaceTempView(name)
