"""Data-quality summary of the raw input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources import read_raw

QUALITY_TABLES = (
    "game_releases", "players", "item_purchases", "shows", "ticket_orders", "fx_rates",
    "ab_participants", "ab_events", "venues", "startups", "funding_rounds", "listings",
)


def table_quality(df: DataFrame, name: str) -> DataFrame:
    """One row: rows, distinct rows, repeated rows, distinct non-NULL values
    of the first column and NULL cells (NaN is a value).

    Equal rows are counted once, in one scan and one shuffle; all figures
    come from those counts.
    """
    first = df.columns[0]
    null_cells = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("int") for c in df.columns])
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    agg = groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("n_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(first).alias("distinct_first"),
        F.coalesce(F.sum(F.col("_copies") * null_cells), F.lit(0)).alias("null_cells"),
    )
    return agg.select(
        F.lit(name).alias("table_name"), "n_rows", "distinct_rows",
        (F.col("n_rows") - F.col("distinct_rows")).alias("repeated_rows"), "distinct_first",
        F.col("null_cells").cast("long").alias("null_cells"),
    )


def table_quality_report(spark: SparkSession, src_dir: str, tables=QUALITY_TABLES) -> DataFrame:
    """Rows, repeated rows, repeated keys and empty cells of every raw table."""
    parts = [table_quality(read_raw(spark, src_dir, t), t) for t in tables]
    return reduce(DataFrame.unionByName, parts)
