"""Distribution tails and quantiles as column expressions.

Spark SQL has no normal, Student t or chi-square distribution functions, but
the JVM it runs in ships Apache Commons Math. ``reflect`` calls its static
special functions, so p-values are computed lazily inside the query, on the
few aggregated rows of a test result. A NULL or NaN argument would fail the
call, so every expression is guarded and yields NULL instead.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"

# Above this many degrees of freedom the incomplete beta loses accuracy; there the
# normal tail with the first term of its expansion in 1 / df is exact to about 1e-12.
_T_EXPANSION_DF = 1e7


def z_quantile(p: float) -> float:
    """Standard normal quantile, e.g. 1.959964 for 0.975."""
    return NormalDist().inv_cdf(p)


def _valid(*cols: Column) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull() & ~F.isnan(c)
    return cond


def _call(cls: str, method: str, *args: Column) -> Column:
    doubles = [a.cast("double") for a in args]
    return F.when(
        _valid(*doubles), F.reflect(F.lit(cls), F.lit(method), *doubles).cast("double")
    )


def normal_sf(z: Column) -> Column:
    """P(Z > z) for a standard normal Z."""
    return 0.5 * _call(_ERF, "erfc", z / math.sqrt(2.0))


def normal_two_sided(z: Column) -> Column:
    """P(|Z| >= |z|)."""
    return _call(_ERF, "erfc", F.abs(z) / math.sqrt(2.0))


def t_two_sided(t: Column, df: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    beta = _call(_BETA, "regularizedBeta", df / (df + t * t), df / 2.0, F.lit(0.5))
    size = F.abs(t)
    density = F.exp(-t * t / 2.0) / math.sqrt(2.0 * math.pi)
    expansion = normal_two_sided(t) + density * size * (t * t + 1.0) / (2.0 * df)
    return F.when(df > _T_EXPANSION_DF, expansion).otherwise(beta)


def t_sf(t: Column, df: Column) -> Column:
    """P(T > t), the one-sided upper tail."""
    half = t_two_sided(t, df) / 2.0
    return F.when(t >= 0, half).otherwise(1.0 - half)


def chi2_sf(x: Column, dof: Column) -> Column:
    """P(X > x) for a chi-square X with ``dof`` degrees of freedom."""
    return F.when(
        dof > 0, _call(_GAMMA, "regularizedGammaQ", dof / 2.0, x / 2.0)
    )
