"""Vectorised reading of text columns inside tasks: slices of bounded size,
words, and 64-bit hashes of any stretch of text.

Texts are handled as UTF-8 bytes. All separators are ASCII, so cutting at
them never splits a character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Bytes of text that a task works on at a time; one longer text is a slice of its own.
SLICE_BYTES = 1 << 20

#: Rows that Spark sends to Python at a time; texts are long.
BATCH_ROWS = 2500

#: Hash base (any odd number will do) and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Word bytes once punctuation separates words too: ASCII letters and digits, and all beyond ASCII.
ALPHANUMERIC = np.array([b > 127 or chr(b).isalnum() for b in range(256)])

LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size to ``BATCH_ROWS``, so that a worker holds few texts at once."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, BATCH_ROWS)


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``most`` bytes at most."""
    if not batch.num_rows:
        return
    size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    at = 0
    while at < batch.num_rows:
        done = size[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(size, done + most, "right")))
        yield batch.slice(at, to - at)
        at = to


def mapped(work: Callable[[pa.RecordBatch], pa.RecordBatch | pa.Table], column: str = "text", most: int = SLICE_BYTES):
    """``work`` on each slice, as a function for ``DataFrame.mapInArrow``."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, column, most):
                out = work(part)
                yield from out.to_batches() if isinstance(out, pa.Table) else [out]

    return run


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, a newline after each, and the n + 1 offsets."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not data:
        return np.zeros(0, np.uint8), at
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


@lru_cache(1)
def _powers(log2: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for x in (_BASE, _INVERSE):
        p = np.full(1 << log2, x, np.uint64)
        p[0] = 1
        both.append(np.multiply.accumulate(p))
    return both[0], both[1]


@lru_cache(2)
def _letters(fold: bool) -> np.ndarray:
    """A random 64-bit number for each byte; the same for both cases if folded."""
    r = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    return r[LOWER] if fold else r


def scrambled(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers that spreads every input bit over the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Hasher:
    """Rolling hash: after one pass, the hash of any stretch costs O(1)."""

    def __init__(self, data: np.ndarray, fold: bool = False):
        self.power, self.inverse = _powers(max(20, int(len(data)).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_letters(fold)[data] * self.power[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return scrambled((self.sums[end] - self.sums[start]) * self.inverse[start])


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of the runs of True."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    return edges[::2], edges[1::2]


class Words:
    """The words of a slice of texts, in order.

    ``start`` and ``end`` are byte positions in ``data``, ``bounds[i]:bounds[i + 1]``
    are the words of text i, ``text`` is each word's text, ``hash`` its hash.
    """

    def __init__(self, texts: pa.Array, letters: np.ndarray = ~SPACES, fold: bool = False):
        self.data, self.offsets = joined(texts)
        self.start, self.end = runs(letters[self.data])
        self.bounds = np.searchsorted(self.start, self.offsets)
        self.count = np.diff(self.bounds)
        self.text = np.repeat(np.arange(len(texts)), self.count)
        self.hasher = Hasher(self.data, fold)
        self.hash = self.hasher.of(self.start, self.end)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of n words within one text."""
        at = np.arange(max(0, len(self.start) - n + 1))
        at = at[self.text[at] == self.text[at + n - 1]]
        total = np.zeros(len(at), np.uint64)
        for k in range(n):
            total = total * np.uint64(_BASE) + self.hash[at + k]
        return at, scrambled(total)


def per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many marks (or their sum) lie between consecutive offsets."""
    sums = np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))
    return np.diff(sums[offsets])


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur more than once, and is there an earlier equal one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, often = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    often[order[1:]] = same
    often[order[:-1]] |= same
    return often, later
