"""Global order statistics without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one
task, and one partitioned by a hot group most rows. Ranks, running sums and
positions are computed here in three distributed steps instead:

1. Spark sorts the rows into ranges by group and order columns, and the
   range number is written with each row;
2. sums per group and range (a few rows per range) give each range's offset;
3. a window inside each group and range adds the rows before it there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import materialize


def join_by(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL, so a NULL group stays a group."""
    keys = list(keys)
    r = right.select(
        *[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    cond = [left[k].eqNullSafe(r[f"_rk_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_rk_{k}" for k in keys])


def ordered_offsets(
    df: DataFrame, order_cols: Sequence[str], weights: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<w>_before``, the sum of ``w`` over rows of the same ``by`` group
    that come strictly before the row in ``order_cols`` order, and
    ``<w>_total``, its sum over the whole group.

    ``order_cols`` must order the rows of a group totally (aggregate to one
    row per value first). NULLs come first.
    """
    by = list(by)
    # Written once, so that every later read sees the same ranges.
    ranges = materialize(df.repartitionByRange(*by, *order_cols).withColumn("_range", F.spark_partition_id()))
    sums = ranges.groupBy(*by, "_range").agg(*[F.sum(w).alias(f"_s_{w}") for w in weights])
    group = Window.partitionBy(*by)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        *by, "_range",
        *[F.coalesce(F.sum(f"_s_{w}").over(earlier), F.lit(0)).alias(f"_o_{w}") for w in weights],
        *[F.sum(f"_s_{w}").over(group).alias(f"{w}_total") for w in weights],
    )
    within = (
        Window.partitionBy(*by, "_range").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    )
    out = join_by(ranges, offsets, by + ["_range"])
    for w in weights:
        out = out.withColumn(
            f"{w}_before", F.col(f"_o_{w}") + F.coalesce(F.sum(w).over(within), F.lit(0))
        )
    return out.drop("_range", *[f"_o_{w}" for w in weights])


def row_positions(
    df: DataFrame,
    order_cols: Sequence[str],
    by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """1-based position of every row in ``order_cols`` order within ``by``."""
    out = ordered_offsets(df.withColumn("_one", F.lit(1)), order_cols, ["_one"], by)
    return out.withColumn(name, (F.col("_one_before") + 1).cast("long")).drop("_one", "_one_before", "_one_total")


def value_rank(
    df: DataFrame, col: str, by: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """SQL ``rank()`` of ``col`` ascending (ties share the lowest rank).

    Rows are first counted per distinct value, so a value held by many rows
    costs one row in the ordering step.
    """
    by = list(by)
    counts = df.groupBy(*by, col).agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = ordered_offsets(counts, [col], ["_cnt"], by)
    ranked = ranked.select(*by, col, (F.col("_cnt_before") + 1).cast("long").alias(name))
    return df.join(ranked, by + [col], "left")


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], k: int, name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k.

    For grouped input whose groups are small (an aggregate per year, per
    sector), a partitioned ``row_number`` is the cheapest plan.
    """
    w = Window.partitionBy(*by).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole table, numbered 1..k.

    ``orderBy().limit()`` plans a TakeOrderedAndProject: each task keeps its
    own k best rows and only those reach the final merge.
    """
    best = df.orderBy(*order_by).limit(k)
    w = Window.orderBy(*order_by)
    return best.withColumn(name, F.row_number().over(w))


def exact_quantiles(
    df: DataFrame,
    value: str,
    qs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Exact quantiles with linear interpolation (as SQL ``percentile``) per
    ``by`` group, without gathering a group's values in one task.
    With ``weight`` each row stands for that many rows (a count column).

    Rows are first counted per distinct value. :func:`ordered_offsets` then
    gives the number of rows below each value, and each quantile is interpolated between the
    values holding positions floor(h) and ceil(h), h = (n - 1) * q, picked by
    an ordinary partial aggregate. NULL values are ignored; a group without
    values is absent.
    """
    by = list(by)
    names = list(names or [f"q{i}" for i in range(len(qs))])
    counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*by, F.col(value).cast("double").alias("_v"))
        .agg((F.sum(weight).cast("long") if weight else F.count(F.lit(1))).alias("_c"))
    )
    cum = ordered_offsets(counts, ["_v"], ["_c"], by)
    start, end = F.col("_c_before"), F.col("_c_before") + F.col("_c")
    aggs = []
    for i, q in enumerate(qs):
        h = (F.col("_c_total") - 1) * float(q)
        lo, hi = F.floor(h), F.ceil(h)
        aggs += [
            F.max(F.when((start <= lo) & (lo < end), F.col("_v"))).alias(f"_lo{i}"),
            F.max(F.when((start <= hi) & (hi < end), F.col("_v"))).alias(f"_hi{i}"),
            F.max(h - lo).alias(f"_f{i}"),
        ]
    agg = cum.groupBy(*by).agg(*aggs)
    # Without groups, a table without values still has one (NULL) row.
    return agg.select(
        *by,
        *[(F.col(f"_lo{i}") + F.col(f"_f{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(n) for i, n in enumerate(names)],
    )


def grouped_quantiles(
    df: DataFrame,
    by: Sequence[str],
    specs: Sequence[tuple[str, Column | str, float]],
    weight: str | None = None,
) -> DataFrame:
    """Exact quantiles of several measures per ``by`` group in one pass.

    ``specs`` holds (output name, measure, q). The measures are unpivoted to
    (measure, value) rows and go through one :func:`exact_quantiles` keyed by
    group and measure, so a group holding most of the rows, or a measure with
    as many distinct values as rows, is still spread over many tasks. Then
    the few result rows are pivoted back: one row per group that has a value
    in some measure; a measure without values in a group gives NULL.
    """
    by = list(by)
    keys: list[str] = []
    measures: list[Column | str] = []
    index: list[int] = []
    for _, col, _ in specs:
        key = col if isinstance(col, str) else str(col)
        if key not in keys:
            keys.append(key)
            measures.append(col)
        index.append(keys.index(key))
    qs = sorted({float(q) for _, _, q in specs})
    long = df.select(
        *by, *([weight] if weight else []),
        F.inline(F.array(*[
            F.struct(F.lit(i).alias("_measure"), (F.col(m) if isinstance(m, str) else m).cast("double").alias("_value"))
            for i, m in enumerate(measures)
        ])),
    )
    names = [f"_q{i}" for i in range(len(qs))]
    q = exact_quantiles(long, "_value", qs, by=by + ["_measure"], names=names, weight=weight)
    return q.groupBy(*by).agg(*[
        F.max(F.when(F.col("_measure") == i, F.col(names[qs.index(float(qv))]))).alias(name)
        for (name, _, qv), i in zip(specs, index)
    ])



def add_quantiles(
    agg: DataFrame,
    df: DataFrame,
    by: Sequence[str],
    specs: Sequence[tuple[str, Column | str, float]],
) -> DataFrame:
    """``agg`` (one row per ``by`` group) with the exact quantiles of
    :func:`grouped_quantiles` over ``df`` added as columns; NULL group keys
    match, and a group without values gets NULL."""
    return attach_by(agg, grouped_quantiles(df, by, specs), by)


def attach_by(agg: DataFrame, extra: DataFrame, by: Sequence[str]) -> DataFrame:
    """``agg`` with the other columns of ``extra`` (at most one row per ``by``
    group) added by a NULL-safe left join; without ``by`` both hold one row
    and the columns come in as scalar subqueries."""
    by = list(by)
    if not by:
        for name in extra.columns:
            agg = agg.withColumn(name, extra.select(name).scalar())
        return agg
    return join_by(agg, extra, by, "left")
