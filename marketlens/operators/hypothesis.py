"""Statistical tests over grouped summaries.

Every test reduces its input to a handful of sufficient statistics with
ordinary aggregates (counts, sums, sums of squares), so the heavy work is a
partial aggregation on the executors; p-values come from
:mod:`marketlens.functions.stats` on the few resulting rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.stats import (
    chi2_sf,
    normal_sf,
    normal_two_sided,
    t_sf,
    t_two_sided,
    z_quantile,
)
from marketlens.operators.ordering import attach_by, exact_quantiles, join_by, ordered_offsets
from marketlens.session import materialize


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def welch_columns(
    n_a: Column, n_b: Column, mean_a: Column, mean_b: Column,
    var_a: Column, var_b: Column, alternative: str = "two-sided",
) -> dict[str, Column]:
    """Welch's t, Welch-Satterthwaite degrees of freedom and p.

    NULL when a side has fewer than two values or both variances are 0.
    """
    sa, sb = var_a / n_a, var_b / n_b
    ok = (n_a >= 2) & (n_b >= 2) & ((var_a > 0) | (var_b > 0))
    t = F.when(ok, (mean_a - mean_b) / F.sqrt(sa + sb))
    df = F.when(ok, (sa + sb) ** 2 / (sa**2 / (n_a - 1) + sb**2 / (n_b - 1)))
    if alternative == "two-sided":
        p = t_two_sided(t, df)
    elif alternative == "greater":
        p = t_sf(t, df)
    else:
        p = t_sf(-t, df)
    return {"t": t, "df": df, "p_value": p}


def welch_ttest(
    df: DataFrame, sample_col: str, value_col: str, a, b,
    by: Sequence[str] = (), alternative: str = "two-sided", alpha: float = 0.05,
) -> DataFrame:
    """Welch's unequal-variance t test of sample ``a`` against ``b``."""
    s = F.col(sample_col)
    v = F.col(value_col)
    agg = df.groupBy(*by).agg(
        F.count(F.when(s == a, v)).alias("n_a"),
        F.count(F.when(s == b, v)).alias("n_b"),
        F.avg(F.when(s == a, v)).alias("mean_a"),
        F.avg(F.when(s == b, v)).alias("mean_b"),
        F.var_samp(F.when(s == a, v)).alias("_var_a"),
        F.var_samp(F.when(s == b, v)).alias("_var_b"),
    )
    cols = welch_columns(
        F.col("n_a"), F.col("n_b"), F.col("mean_a"), F.col("mean_b"),
        F.col("_var_a"), F.col("_var_b"), alternative,
    )
    out = agg.select(*by, "n_a", "n_b", "mean_a", "mean_b", *[c.alias(k) for k, c in cols.items()])
    return out.withColumn("reject", F.col("p_value") < alpha)


def proportion_ztest_columns(
    n_a: Column, n_b: Column, x_a: Column, x_b: Column, conf: float = 0.95
) -> dict[str, Column]:
    """Two-proportion z test (pooled variance) with an unpooled interval.

    NULL where undefined: everything about an empty group, and z and p without any variance.
    """
    rate_a, rate_b = _div(x_a, n_a), _div(x_b, n_b)
    diff = rate_b - rate_a
    pooled = _div(x_a + x_b, n_a + n_b)
    se_pooled = F.sqrt(pooled * (1 - pooled) * (_div(F.lit(1), n_a) + _div(F.lit(1), n_b)))
    z = F.when(se_pooled > 0, diff / se_pooled)
    se = F.sqrt(_div(rate_a * (1 - rate_a), n_a) + _div(rate_b * (1 - rate_b), n_b))
    q = z_quantile(0.5 + conf / 2)
    return {
        "rate_a": rate_a, "rate_b": rate_b, "diff": diff,
        "lift": F.when(rate_a != 0, diff / rate_a),
        "z": z, "p_value": normal_two_sided(z),
        "ci_low": diff - q * se, "ci_high": diff + q * se,
    }


def contingency_chi2(
    df: DataFrame, row_col: str, col_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Pearson chi-square test of independence of two categorical columns.

    One row per ``by`` group: n, n_rows (row values present), n_cols, chi2,
    dof, p_value, cramers_v and min_expected. Only values present count;
    a value with no row in some cell is a cell with count 0, and
    chi2 = N * (sum of O^2 / (row total * column total) - 1) needs no such
    empty cells. NULL is a category like any other. Statistics are NULL when either side has a single value.
    """
    by = list(by)
    cells = df.groupBy(*by, row_col, col_col).agg(F.count(F.lit(1)).alias("_o"))
    rows = cells.groupBy(*by, row_col).agg(F.sum("_o").alias("_r"))
    cols = cells.groupBy(*by, col_col).agg(F.sum("_o").alias("_c"))
    joined = join_by(join_by(cells, rows, by + [row_col]), cols, by + [col_col])
    agg = joined.groupBy(*by).agg(
        F.sum("_o").alias("n"),
        F.count_distinct(F.struct(row_col)).alias("n_rows"),
        F.count_distinct(F.struct(col_col)).alias("n_cols"),
        F.sum(F.col("_o").cast("double") ** 2 / (F.col("_r").cast("double") * F.col("_c"))).alias("_s"),
        F.min("_r").alias("_min_r"),
        F.min("_c").alias("_min_c"),
    )
    ok = (F.col("n_rows") > 1) & (F.col("n_cols") > 1)
    chi2 = F.when(ok, F.col("n") * (F.col("_s") - 1))
    dof = ((F.col("n_rows") - 1) * (F.col("n_cols") - 1)).cast("long")
    k = F.least(F.col("n_rows"), F.col("n_cols")) - 1
    return agg.select(
        *by, "n", "n_rows", "n_cols",
        chi2.alias("chi2"), dof.alias("dof"),
        F.when(ok, chi2_sf(chi2, dof)).alias("p_value"),
        F.when(ok, F.sqrt(chi2 / (F.col("n") * k))).alias("cramers_v"),
        (F.col("_min_r").cast("double") * F.col("_min_c") / F.col("n")).alias("min_expected"),
    )


def mann_whitney(
    df: DataFrame, sample_col: str, value_col: str, x, y,
    by: Sequence[str] = (), alternative: str = "two-sided", medians: bool = False,
) -> DataFrame:
    """Mann-Whitney U of sample ``x`` against ``y`` with tie correction.

    u = pairs where the x value is larger plus half the tied pairs; rows without
    a value are left out. Rows are
    first counted per distinct value, then the count of smaller ``y`` values
    below each value comes from :func:`ordered_offsets`, so no task ever
    holds more than one range of distinct values.

    z uses the tie-corrected variance
    n_x*n_y/12 * (N + 1 - sum(t^3 - t) / (N (N - 1))) and a continuity
    correction of 0.5 toward the mean; p is the normal tail for
    ``alternative`` ('two-sided', 'greater': x tends to be larger, 'less').
    With ``medians`` the samples' medians (linear interpolation) are added
    as ``median_x`` and ``median_y``, computed from the same value counts.
    """
    by = list(by)
    s = F.col(sample_col)
    counts = df.filter(s.isin(x, y) & F.col(value_col).isNotNull()).groupBy(*by, value_col).agg(
        F.count_if(s == F.lit(x)).alias("_nx"),
        F.count_if(s == F.lit(y)).alias("_ny"),
    ).withColumn("_x", F.col("_nx").cast("double")).withColumn("_y", F.col("_ny").cast("double"))
    # Written once: the ranking reads the counts several times, the medians once more.
    counts = materialize(counts)
    cum = ordered_offsets(counts, [value_col], ["_y"], by)
    t = F.col("_x") + F.col("_y")
    agg = cum.groupBy(*by).agg(
        F.sum("_x").cast("long").alias("n_x"),
        F.sum("_y").cast("long").alias("n_y"),
        F.sum(F.col("_x") * (F.col("_y_before") + F.col("_y") / 2)).alias("u"),
        F.sum(t * t * t - t).alias("_ties"),
    )
    if medians:
        # The same value counts, one row per value and sample weighted by
        # that sample's count: both medians in one quantile pass.
        sides = counts.select(
            *by, value_col,
            F.inline(F.array(
                F.struct(F.lit("x").alias("_side"), F.col("_nx").alias("_w")),
                F.struct(F.lit("y").alias("_side"), F.col("_ny").alias("_w")),
            )),
        ).filter(F.col("_w") > 0)
        med = exact_quantiles(sides, value_col, [0.5], by + ["_side"], names=["_med"], weight="_w")
        wide = med.groupBy(*by).agg(
            *[F.max(F.when(F.col("_side") == sd, F.col("_med"))).alias(f"median_{sd}") for sd in ("x", "y")]
        )
        agg = attach_by(agg, wide, by)
    nx, ny = F.col("n_x").cast("double"), F.col("n_y").cast("double")
    n = nx + ny
    var = nx * ny / 12.0 * (n + 1 - _div(F.col("_ties"), n * (n - 1)))
    sigma = F.when((nx > 0) & (ny > 0) & (var > 0), F.sqrt(var))
    d = F.col("u") - nx * ny / 2.0
    if alternative == "two-sided":
        z = F.signum(d) * F.greatest(F.abs(d) - 0.5, F.lit(0.0)) / sigma
        p = normal_two_sided(z)
    elif alternative == "greater":
        z = (d - 0.5) / sigma
        p = normal_sf(z)
    else:
        z = (d + 0.5) / sigma
        p = normal_sf(-z)
    return agg.select(
        *by, "n_x", "n_y", "u", z.alias("z"), p.alias("p_value"), *(["median_x", "median_y"] if medians else [])
    )


def holm_adjust(tests: DataFrame, p_col: str = "p_value", name: str = "p_adjusted") -> DataFrame:
    """Holm's step-down adjustment over a family of test results.

    ``tests`` holds one row per test of one family (a handful of rows), so
    the window over the whole family is tiny. Sorted by p ascending, the j-th
    test gets max over i <= j of min(1, (m - i + 1) * p_i), where m counts the
    tests that have a p-value.
    """
    m = F.count(p_col).over(Window.partitionBy())
    order = Window.orderBy(F.col(p_col).asc_nulls_last())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = tests.withColumn("_j", F.row_number().over(order)).withColumn("_m", m)
    out = out.withColumn("_step", F.least(F.lit(1.0), (F.col("_m") - F.col("_j") + 1) * F.col(p_col)))
    out = out.withColumn(name, F.when(F.col(p_col).isNotNull(), F.max("_step").over(running)))
    return out.drop("_j", "_m", "_step")


def sample_size_two_proportions(
    p0: Column, effect: Column, alpha: float = 0.05, power: float = 0.8
) -> Column:
    """Units per group to detect an absolute lift ``effect`` over rate ``p0``
    with a two-sided test at ``alpha`` and the given power. NULL if p0 + effect >= 1.
    """
    a = z_quantile(1 - alpha / 2)
    b = z_quantile(power)
    p1 = p0 + effect
    pbar = (p0 + p1) / 2
    num = (a * F.sqrt(2 * pbar * (1 - pbar)) + b * F.sqrt(p0 * (1 - p0) + p1 * (1 - p1))) ** 2
    return F.when((p1 < 1) & (effect > 0), F.ceil(num / (effect * effect)).cast("long"))


__all__ = [
    "contingency_chi2", "holm_adjust", "mann_whitney", "proportion_ztest_columns",
    "sample_size_two_proportions", "welch_columns", "welch_ttest",
]
