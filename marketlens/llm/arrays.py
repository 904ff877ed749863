"""Array expressions that take time in proportion to the array, or nearly so."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that ``stretch`` may read beyond those it returns.
BLOCK_CHARS = 1000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often and deep inside it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _doublings(n: Column) -> Column:
    """1, 2, 4, ... up to the first power of two that is not below n."""
    return F.transform(F.sequence(F.lit(0), F.length(F.bin(n))), lambda i: F.call_function("shiftleft", F.lit(1), i))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place what ``combine`` (a sum, a maximum) makes of all values up to it.

    Each step combines every value with that a step before it, and steps double, so no array is ever grown element by element.
    """
    return F.aggregate(_doublings(F.size(values)), values, lambda now, step: F.transform(
        now, lambda x, i: F.when(i < step, x).otherwise(combine(x, F.get(now, i - step)))))


def count_below(ordered: Column, value: Column) -> Column:
    """How many elements of an ascending array are smaller than a value."""
    return F.aggregate(F.reverse(_doublings(F.size(ordered))), F.lit(0), lambda at, step: F.when(
        F.get(ordered, at + step - 1) < value, at + step).otherwise(at))


def blocks(text: Column) -> Column:
    """A text in blocks of characters, for ``stretch``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))


def stretch(parts: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to ``end`` of a text in blocks, without counting from its beginning."""
    first = F.floor(start / BLOCK_CHARS).cast("int")
    some = F.slice(parts, first + 1, F.floor(end / BLOCK_CHARS).cast("int") - first + 1)
    return F.substring(F.array_join(some, ""), start - first * BLOCK_CHARS + 1, end - start)
