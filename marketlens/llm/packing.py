"""Best-fit packing of items into sequences of a fixed capacity.

Which item of a size goes into which gap of a size does not matter, so best fit is
worked out exactly on the number of items per size. The resulting plan is as small as
there are sizes, however many items there are; each item then finds its place by its number among those of its size.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketlens.llm.files import written


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best fit by falling size over ``counts[size]`` items.

    Rows (at, sequence, per, offset): from the item numbered ``at`` in order of falling size, up to
    the next row, ``per`` items each go to ``sequence`` and those after it, one behind the other from ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # runs of sequences (first, count) by gap
    filled = 0  # bit g: there is a gap of size g
    plan, at, opened = [], 0, 0

    def leave(gap: int, first: int, count: int) -> None:
        nonlocal filled
        if gap and count:
            gaps[gap].append((first, count))
            filled |= 1 << gap

    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            fits = filled >> size
            if fits:
                gap = size + (fits & -fits).bit_length() - 1
                first, count = gaps[gap].pop()
                if not gaps[gap]:
                    filled ^= 1 << gap
            else:
                gap, first, count = capacity, opened, -(-left // (capacity // size))
                opened += count
            # The smallest gap stays the smallest while it holds another item, so each is filled before the next.
            per = min(gap // size, left)
            full = min(count, left // per)
            plan.append((at, first, per, capacity - gap))
            leave(gap - per * size, first, full)
            leave(gap, first + full, count - full)
            at, left = at + full * per, left - full * per
    return np.array(plan, np.int64).reshape(-1, 4)


def _with(df: DataFrame, *names: str) -> StructType:
    """The schema of ``df`` and more columns of whole numbers."""
    return StructType([*df.schema, *(StructField(n, LongType()) for n in names)])


def pack(items: DataFrame, size: Column | str, capacity: int) -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset``: where each lies in as few sequences as best fit needs.

    Sizes are whole numbers; the driver sees only their counts, at most
    ``capacity`` of them. Sequences are filled from 0 without holes. Items
    without a size or of size 0 or less take no room and get NULLs; one larger than ``capacity``
    is an error. Equal and repeated rows are packed one by one. Columns of
    ``items`` that are named like the two new ones are replaced.
    """
    size = F.col(size) if isinstance(size, str) else size
    sized = items.withColumn("_size", F.when(size > capacity, F.raise_error(F.lit(f"an item is larger than {capacity}"))).otherwise(
        F.greatest(F.coalesce(size, F.lit(0)), F.lit(0))).cast("long")).drop("sequence_id", "offset")

    def number(batches):
        """Number the items of each size within the task."""
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            sizes = batch["_size"].to_numpy()
            order = np.argsort(sizes, kind="stable")
            count = np.bincount(sizes, minlength=capacity + 1)
            numbers = np.empty(len(sizes), np.int64)
            numbers[order] = np.arange(len(sizes)) + np.repeat(seen - np.cumsum(count) + count, count)
            seen += count
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(sizes), task, np.int64)), pa.array(numbers)], [*batch.schema.names, "_task", "_number"])

    base = written(sized.mapInArrow(number, _with(sized, "_task", "_number")), "pack_items")
    by_task = written(base.groupBy("_task", "_size").agg(F.count("*").alias("n")), "pack_counts")
    counts = dict(by_task.where("_size > 0").groupBy("_size").agg(F.sum("n")).collect())
    plan = best_fit(counts, capacity)
    before = np.zeros(capacity + 1, np.int64)  # items larger than each size
    for s in range(capacity - 1, 0, -1):
        before[s] = before[s + 1] + counts.get(s + 1, 0)

    def place(batches):
        for batch in batches:
            sizes = batch["_size"].to_numpy()
            item = before[sizes] + batch["_number"].to_numpy() + batch["_earlier"].to_numpy()
            none = sizes == 0
            if len(plan):
                at, first, per, offset = plan[np.searchsorted(plan[:, 0], item, "right") - 1].T
                found = first + (item - at) // per, offset + (item - at) % per * sizes
            else:
                found = item, item
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), *(pa.array(x, pa.int64(), mask=none) for x in found)], [*columns, "sequence_id", "offset"])

    earlier = F.sum("n").over(Window.partitionBy("_size").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    rows = base.join(by_task.select("_task", "_size", F.coalesce(earlier, F.lit(0)).alias("_earlier")), ["_task", "_size"])
    result = base.drop("_size", "_task", "_number")
    columns = result.columns
    return rows.mapInArrow(place, _with(result, "sequence_id", "offset"))
