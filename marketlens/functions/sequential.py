"""Limits for a test statistic that is looked at again and again while data come in."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

#: Nodes and weights of the quadrature on one stretch of [-1, 1].
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(16)

#: Standard deviations beyond which a normal density is taken for zero.
_FAR = 9.0

_erfc = np.frompyfunc(math.erfc, 1, 1)


def _upper(x: np.ndarray) -> np.ndarray:
    """Standard normal tail beyond each x."""
    return 0.5 * _erfc(x / math.sqrt(2)).astype(float)


def look_boundaries(seen: Sequence[float], alpha: float = 0.05) -> list[float]:
    """For each look the |z| from which on the test is decided, with false alarms over all looks at ``alpha``.

    ``seen`` holds the growing number of units at each look. Up to every look, a share of ``alpha`` is spent that is
    proportional to the units seen by then. The sum of all data so far is a random walk without effect; its
    density over the paths not yet decided is carried from look to look by quadrature, in stretches as fine as the walk's steps.
    """
    share = np.asarray(seen, float) / (seen[-1] if len(seen) else 1)
    limits, x, mass, before = [], np.zeros(1), np.ones(1), 0.0
    for t in share:
        step = math.sqrt(t - before)
        spend = alpha * (t - before)
        low, high = 0.0, _FAR * 5
        near = x + _FAR * step > 0  # by symmetry one side is enough
        for _ in range(80):
            limit = (low + high) / 2
            crossed = 2 * float(mass[near] @ _upper((limit - x[near]) / step))
            low, high = (limit, high) if crossed > spend else (low, limit)
        limits.append(high / math.sqrt(t))
        stretches = math.ceil(high / step)
        edges = np.linspace(-high, high, stretches + 1)
        half = high / stretches
        after, density = [], []
        for a in edges[:-1]:
            nodes = a + half * (1 + _NODES)
            i, j = np.searchsorted(x, [nodes[0] - _FAR * step, nodes[-1] + _FAR * step])
            z = (nodes[:, None] - x[i:j]) / step
            after.append(nodes)
            density.append(np.exp(-z * z / 2) @ mass[i:j] / (step * math.sqrt(2 * math.pi)) * half * _WEIGHTS)
        x, mass, before = np.concatenate(after), np.concatenate(density), t
    return limits
