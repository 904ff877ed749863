"""Regression models whose input never leaves the executors.

Both models need only sums of products over the rows, a matrix as wide as the
model has columns. Tasks add up their own part of it; the driver solves the small system.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.ordering import join_by
from marketlens.session import materialize

#: A direction with less than this share of a column's size is taken for rounding, not for data.
_RANK_TOLERANCE = 1e-10


def cross_products(df: DataFrame, columns: Sequence[Column | str], weight: Column | float = 1.0) -> np.ndarray:
    """The matrix of sums over all rows of ``weight * x_i * x_j`` for the given columns."""
    k = len(columns)
    x = [(F.col(c) if isinstance(c, str) else c).cast("double").alias(f"x{i}") for i, c in enumerate(columns)]
    w = weight if isinstance(weight, Column) else F.lit(float(weight))

    def partial(batches):
        total = np.zeros((k, k))
        for batch in batches:
            w, *x = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            x = np.column_stack(x)
            total += (x * w[:, None]).T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k * k)), pa.array(total.ravel())], ["cell", "value"])

    sums = df.select(w.alias("w"), *x).mapInArrow(partial, "cell long, value double").groupBy("cell").agg(F.sum("value"))
    out = np.zeros(k * k)
    for cell, value in sums.collect():
        out[cell] = value
    return out.reshape(k, k)


def _values(df: DataFrame, column: str) -> list:
    """The distinct values of a category, in a fixed order, NULL first."""
    return [r[0] for r in df.select(column).distinct().orderBy(F.col(column).asc_nulls_first()).collect()]


def _indicator(column: str, value) -> Column:
    return F.col(column).eqNullSafe(F.lit(value)).cast("double")


def fitted_values(
    df: DataFrame, target: str, numeric: Sequence[str], effects: Sequence[str], group: str, name: str = "fitted"
) -> DataFrame:
    """``df`` with the value that ordinary least squares expects for ``target``.

    The model has a slope for each ``numeric`` column, an effect for each value of the ``effects``
    columns (few values, one model column each), and one for each value of ``group``, which may have
    millions. Group effects need no model columns: they are taken out of all other columns, as the
    mean within the group, and follow from the slopes at the end. NULL is a value
    like any other in ``effects`` and ``group``; ``target`` and ``numeric`` must be present in every row.

    Where several fits are equally good (effects that always go together, a column without
    variation), the fitted values are the same in all of them.
    """
    x = [target, *numeric]
    n, *about = df.agg(F.count(F.lit(1)), *[F.avg(c) for c in x], *[F.sum(F.col(c).cast("double") ** 2) for c in numeric]).first()
    if not n:
        return df.withColumn(name, F.lit(None).cast("double"))
    centre, squares = about[: len(x)], about[len(x) :]
    columns = [F.col(c) - m for c, m in zip(x, centre)]
    columns += [_indicator(c, v) for c in effects for v in _values(df, c)]
    k = len(columns)
    sums = materialize(df.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c.cast("double")).alias(f"_s{i}") for i, c in enumerate(columns)]))
    within = cross_products(df, columns) - cross_products(sums, [f"_s{i}" for i in range(k)], 1 / F.col("_n"))
    # Columns are brought to one size before deciding which directions hold data.
    size = np.sqrt([s or 1.0 for s in squares] + [float(n)] * (k - len(x)))
    scaled = within[1:, 1:] / np.outer(size, size)
    slopes = np.linalg.pinv(scaled, rcond=_RANK_TOLERANCE, hermitian=True) @ (within[1:, 0] / size) / size

    def along(values: Sequence[Column]) -> Column:
        out = F.lit(0.0)
        for v, slope in zip(values, slopes.tolist()):
            out = out + v * F.lit(slope)
        return out

    effect = (F.col("_s0") - along([F.col(f"_s{i}") for i in range(1, k)])) / F.col("_n") + centre[0]
    return join_by(df, sums.select(group, effect.alias("_effect")), [group]).withColumn(
        name, F.col("_effect") + along(columns[1:])).drop("_effect")


def penalised_odds(
    counts: DataFrame, rows: str, hits: str, effects: Sequence[str], numeric: Sequence[str] = (), penalty: float = 1.0
) -> dict[tuple[str, object], float] | None:
    """Effects on the log odds of a hit that maximise log-likelihood - penalty / 2 * sum of squared effects.

    ``counts`` holds one line per combination of the ``effects`` and ``numeric`` columns, with the number of
    ``rows`` and of ``hits`` among them. The constant carries no penalty, so the effects of one
    column add up to 0. Returns the effect of each (column, value), of (column, None) for a numeric one; None unless
    there are both hits and misses. Newton's method, each step one pass over the counts.
    """
    n, h = counts.agg(F.sum(rows), F.sum(hits)).first()
    if not h or h == n:
        return None
    names = [(c, v) for c in effects for v in _values(counts, c)] + [(c, None) for c in numeric]
    columns = [F.lit(1.0), *(_indicator(c, v) for c, v in names[: len(names) - len(numeric)]), *(F.col(c) for c in numeric)]
    k = len(columns)
    design = materialize(counts.select(
        F.col(rows).cast("double").alias("_n"), F.col(hits).cast("double").alias("_h"), *[c.cast("double").alias(f"_x{i}") for i, c in enumerate(columns)]))
    ridge = np.diag([0.0] + [penalty] * (k - 1))

    def at(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Objective, gradient and curvature."""

        def partial(batches):
            total = np.zeros(1 + k + k * k)
            for batch in batches:
                n, h, *x = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
                x = np.column_stack(x)
                z = x @ beta
                p = 0.5 + 0.5 * np.tanh(z / 2)
                total[0] += h @ z - n @ np.logaddexp(0, z)
                total[1 : k + 1] += x.T @ (h - n * p)
                total[k + 1 :] += ((x * (n * p * (1 - p))[:, None]).T @ x).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

        out = np.zeros(1 + k + k * k)
        for cell, value in design.mapInArrow(partial, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect():
            out[cell] = value
        return out[0] - beta @ ridge @ beta / 2, out[1 : k + 1] - ridge @ beta, out[k + 1 :].reshape(k, k) + ridge

    beta = np.zeros(k)
    beta[0] = math.log(h / (n - h))
    value, gradient, curvature = at(beta)
    for _ in range(100):
        step = np.linalg.solve(curvature, gradient)
        if np.abs(step).max() < 1e-10:
            break
        new = at(beta + step)
        while new[0] < value - 1e-9 * abs(value) and np.abs(step).max() > 1e-10:  # the full step went too far
            step /= 2
            new = at(beta + step)
        beta, (value, gradient, curvature) = beta + step, new
    return dict(zip(names, beta[1:].tolist()))
