"""Removing repeated rows and repeated keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows repeated exactly count once (one shuffle on the full row)."""
    return df.distinct()


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows with an equal key are copies.

    Spark combines map-side, so only one row per key and partition crosses
    the shuffle.
    """
    return df.dropDuplicates(list(keys))


def keep_best(
    df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]]
) -> DataFrame:
    """Keep the best row of each key: the first by ``order``, a list of
    (column, descending) with NULLs last either way; remaining ties go to
    the smallest whole row, so the choice is repeatable.

    An aggregate, not a window: ``min_by`` over an encoded sort key is
    combined map-side, so a key holding a large share of the rows (many
    copies of one record, or many NULL keys) crosses the shuffle as one row
    per task instead of being sorted in one task. Descending needs a numeric
    column (it is negated); text and dates sort ascending only.
    """
    fields = []
    for c, desc in order:
        col = F.col(c)
        if desc:
            if not isinstance(df.schema[c].dataType, T.NumericType):
                raise ValueError(f"descending order needs a numeric column: {c}")
            col = -col
        fields += [F.col(c).isNull(), col]
    row = F.struct(*df.columns)
    best = df.groupBy(*keys).agg(F.min_by(row, F.struct(*fields, row)).alias("_best"))
    return best.select("_best.*")


def keep_first(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row of each key by any ``order_by``.

    The window is partitioned by the key, so every key is ranked in its own
    task after one shuffle on the key; for keys that may hold a large share
    of the rows use :func:`keep_best`.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
