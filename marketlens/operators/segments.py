"""Groups of similar rows, found without limits set by hand."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells of similar rows that the driver works on at most.
MAX_CELLS = 20_000

#: Widths of a cell in millionths of a standard deviation; the first keeps all different rows apart.
_WIDTHS = (1, 10_000, 30_000, 100_000, 300_000, 1_000_000, 10_000_000)

#: Random starts, of which the best result is taken.
_STARTS = 40

_UNIT = 10**6


def _centres(points: np.ndarray, weight: np.ndarray, k: int) -> np.ndarray:
    """Centres with the smallest weighted sum of squared distances over several starts."""
    rng, best = np.random.default_rng(1), (math.inf, points[:0])
    for _ in range(_STARTS):
        centres = points[[rng.choice(len(points), p=weight / weight.sum())]]
        while len(centres) < k:  # the next start is likely far from those there are
            far = weight * ((points[:, None] - centres) ** 2).sum(2).min(1)
            centres = np.vstack([centres, points[rng.choice(len(points), p=far / far.sum())]])
        for _ in range(300):
            distance = ((points[:, None] - centres) ** 2).sum(2)
            own = distance.argmin(1)
            total = np.bincount(own, weight, k)
            sums = np.column_stack([np.bincount(own, weight * x, k) for x in points.T])
            moved = np.where(total[:, None] > 0, sums / np.maximum(total, 1)[:, None], centres)
            if np.array_equal(moved, centres):
                break
            centres = moved
        best = min(best, (float(weight @ distance.min(1)), centres), key=lambda found: found[0])
    return best[1]


def segmented(df: DataFrame, traits: Sequence[Column], k: int, name: str = "segment") -> DataFrame:
    """``df`` with a number from 1 to ``k`` for the group of similar rows that each belongs to.

    Traits are brought to one standard deviation; groups keep the squared distances to their means small. They are numbered by
    the mean of the first trait, highest first. Rows that are equal in all traits share a group, and fewer than ``k`` different
    rows make fewer groups. Sums are taken over whole numbers (traits count in millionths), so neither the order
    nor the partitioning of the rows changes the result. Traits must not be NULL.

    The driver sees at most ``MAX_CELLS`` cells of neighbouring rows with their means and sizes, however many rows
    there are: cells get wider until they are few enough.
    """
    m = len(traits)
    raw = [F.round(t * _UNIT).cast("long") for t in traits]
    n, *sums = df.agg(F.count(F.lit(1)), *[s for x in raw for s in (F.sum(x.cast("decimal(20,0)")), F.sum((x.cast("decimal(19,0)") * x.cast("decimal(19,0)"))))]).first()
    if not n:
        return df.withColumn(name, F.lit(None).cast("int"))
    spread = [math.isqrt(max(0, n * int(b) - int(a) ** 2)) / n for a, b in zip(sums[::2], sums[1::2])]
    scaled = [F.round(x * (_UNIT / s)).cast("long") if s else F.lit(0).cast("long") for x, s in zip(raw, spread)]
    points = df.select("*", *[x.alias(f"_z{i}") for i, x in enumerate(scaled)])
    for width in _WIDTHS:
        cells = points.groupBy(*[F.floor(F.col(f"_z{i}") / width).alias(f"_c{i}") for i in range(m)]).agg(
            F.count(F.lit(1)), *[F.sum(f"_z{i}") for i in range(m)]).limit(MAX_CELLS + 1).collect()
        if len(cells) <= MAX_CELLS:
            break
    cells = np.array(sorted(tuple(c)[m:] for c in cells), float)
    weight, means = cells[:, 0], cells[:, 1:] / cells[:, :1] / _UNIT
    means, place = np.unique(means, axis=0, return_inverse=True)
    centres = _centres(means, np.bincount(place.ravel(), weight), min(k, len(means)))

    def nearest(numbers: Sequence[int]) -> Column:
        return F.array_min(F.array(*[
            F.struct(sum((F.col(f"_z{i}") / _UNIT - float(x)) ** 2 for i, x in enumerate(c)).alias("distance"), F.lit(number).alias("number"))
            for c, number in zip(centres, numbers)]))["number"]

    found = points.groupBy(nearest(range(len(centres))).alias("own")).agg(F.sum("_z0").cast("decimal(38,0)") / F.count(F.lit(1))).collect()
    order = [own for own, _ in sorted(found, key=lambda r: (-r[1], r[0]))]
    order += [i for i in range(len(centres)) if i not in order]
    return points.withColumn(name, nearest([order.index(i) + 1 for i in range(len(centres))])).select(*df.columns, name)
