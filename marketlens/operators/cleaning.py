"""Cleaning operators: group-wise imputation and IQR outlier filters."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.text import normalize_text
from marketlens.operators.ordering import add_quantiles, grouped_quantiles


def _null_safe_join(df: DataFrame, other: DataFrame, by: Sequence[str]) -> DataFrame:
    """Left join on ``by`` where NULL keys match each other (a NULL group
    is a group of its own)."""
    renamed = other
    for c in by:
        renamed = renamed.withColumnRenamed(c, f"_k_{c}")
    cond = None
    for c in by:
        term = df[c].eqNullSafe(renamed[f"_k_{c}"])
        cond = term if cond is None else cond & term
    return df.join(renamed, cond, "left").drop(*[f"_k_{c}" for c in by])


def impute_by_group(
    df: DataFrame, col: str, by: Sequence[str], flag: str = "imputed"
) -> DataFrame:
    """Fill NULLs of ``col`` with the group's median, else the overall median.

    Medians interpolate linearly over the non-NULL values. ``flag`` marks the
    filled rows. Group medians are one row per group, joined back null-safely;
    both they and the overall median are exact without gathering a group's
    values in one task.
    """
    by = list(by)
    medians = grouped_quantiles(df, by, [("_gm", col, 0.5)])
    overall = grouped_quantiles(df, [], [("_om", col, 0.5)]).select("_om").scalar()
    out = _null_safe_join(df, medians, by)
    return out.withColumn(flag, F.col(col).isNull() & F.coalesce(F.col("_gm"), overall).isNotNull()) \
        .withColumn(col, F.coalesce(F.col(col), F.col("_gm"), overall)).drop("_gm")


def iqr_bounds(
    df: DataFrame, col: str, by: Sequence[str] = (), k: float = 1.5,
    quantiles: tuple[float, float] | None = None,
) -> DataFrame:
    """Per group: rows, q1, q3 and the fences q1 - k*IQR, q3 + k*IQR.

    With ``quantiles=(lo, hi)`` the fences are those two quantiles instead
    (``q1`` and ``q3`` then hold them too).
    """
    lo, hi = quantiles or (0.25, 0.75)
    rows = df.groupBy(*by).agg(F.count(col).alias("rows"))
    agg = add_quantiles(rows, df, by, [("_q1", col, lo), ("_q3", col, hi)])
    q1, q3 = F.col("_q1"), F.col("_q3")
    if quantiles is None:
        low, high = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
    else:
        low, high = q1, q3
    return agg.select(*by, "rows", q1.alias("q1"), q3.alias("q3"), low.alias("low"), high.alias("high"))


def filter_iqr(
    df: DataFrame, col: str, by: Sequence[str] = (), k: float = 1.5,
    quantiles: tuple[float, float] | None = None, keep_nulls: bool = False, few_groups: bool = False,
) -> DataFrame:
    """Keep rows whose ``col`` lies within the group's fences, inclusive;
    adds ``low`` and ``high``. Fences are the IQR fences, or two quantiles
    when ``quantiles`` is given. Rows with NULL ``col`` are kept only with
    ``keep_nulls``. ``few_groups`` says that ``by`` has a small, fixed set of
    values: the fences then go to every task and no row is moved."""
    by = list(by)
    bounds = iqr_bounds(df, col, by, k, quantiles).select(*by, "low", "high")
    if by:
        joined = _null_safe_join(df, F.broadcast(bounds) if few_groups else bounds, by)
    else:
        joined = df.withColumn("low", bounds.select("low").scalar()).withColumn(
            "high", bounds.select("high").scalar()
        )
    inside = F.col(col).between(F.col("low"), F.col("high"))
    return joined.filter(inside | F.col(col).isNull() if keep_nulls else inside)


def snake_case(name: str) -> str:
    """'Year_of_Release' and 'yearOfRelease' become 'year_of_release'."""
    out = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name.strip())
    return re.sub(r"[^0-9a-zA-Z]+", "_", out).strip("_").lower()


def clean_columns(
    df: DataFrame,
    types: Mapping[str, str] | None = None,
    text_cols: Sequence[str] = (),
    null_tokens: Sequence[str] = (),
) -> DataFrame:
    """Snake-case the column names; trim, collapse white space and lower-case
    ``text_cols``; turn ``null_tokens`` (any case) into NULL; cast columns to
    ``types`` (snake-cased name -> Spark type), where unparsable values,
    NaN and infinities become NULL. One projection, no shuffle.
    """
    types = dict(types or {})
    tokens = [t.strip().lower() for t in null_tokens]
    cols = []
    for c in df.columns:
        name = snake_case(c)
        col = F.col(f"`{c}`")
        if name in text_cols:
            col = normalize_text(col)
        if tokens and isinstance(df.schema[c].dataType, T.StringType):
            col = F.when(~F.lower(F.trim(col)).isin(*tokens) | col.isNull(), col)
        if name in types:
            col = col.try_cast(types[name])
            if types[name] in ("double", "float"):
                col = F.when(~F.isnan(col) & (F.abs(col) != float("inf")), col)
        cols.append(col.alias(name))
    return df.select(*cols)


def band(value: Column, edges: Sequence[float], labels: Sequence[str], unknown: str = "unknown") -> Column:
    """Label of the half-open band [edge_i, edge_i+1) holding ``value``.

    n edges give n + 1 bands (below the first edge, between edges, from the
    last edge up); NULL becomes ``unknown``.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("n edges need n + 1 labels")
    expr = F.when(value.isNull(), F.lit(unknown))
    for edge, label in zip(edges, labels):
        expr = expr.when(value < edge, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))
