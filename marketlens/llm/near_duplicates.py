"""Near-duplicate documents by MinHash with tensored banding.

Instead of computing new hashes for each of many hash tables, two small
collections of keys are made per document, each key from a few MinHash values. Every pair of a
key of the first and one of the second collection is a table, so the number of hashes
grows with the square root of the number of tables.

Documents that share a table's bucket are candidates. Exact similarity on the full shingle
sets then decides, in blocks of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.llm.components import components
from marketlens.llm.files import written
from marketlens.llm.text import Words, mapped, scrambled

#: Distinct shingle sets that are compared with one another in one go.
BLOCK = 256

#: Shingles whose occurrences are counted at a time.
_COLUMNS = 4096

_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct runs of n words; a shorter text is one run."""
    w = Words(texts, fold=True)
    at, found = w.windows(n)
    bounds = np.searchsorted(w.text[at], np.arange(len(texts) + 1))
    sets = [np.unique(found[a:b]) for a, b in zip(bounds, bounds[1:])]
    for i in np.flatnonzero((w.count > 0) & (w.count < n)).tolist():
        whole = np.full(1, w.count[i], np.uint64)
        for h in w.hash[w.bounds[i] : w.bounds[i + 1]]:
            whole = scrambled(whole * _ODD + h)
        sets[i] = whole
    return sets


def set_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """One number for each set; equal sets have equal numbers."""
    return np.array([scrambled(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)


def collection_size(similarity_pct: int, hashes: int, missed: float) -> int:
    """Keys per collection, so that a pair at the threshold shares no table with at most probability ``missed``."""
    return math.ceil(math.log(missed / 2) / math.log(1 - (similarity_pct / 100) ** hashes))


def collections(sets: list[np.ndarray], keys: int, hashes: int) -> np.ndarray:
    """Both collections of every set, as an array of sets x (2 * keys)."""
    factors = np.random.default_rng(11).integers(1, 1 << 63, (2 * keys, hashes), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.zeros((len(sets), 2 * keys), np.uint64)
    some = [i for i, s in enumerate(sets) if len(s)]
    if some:
        flat = np.concatenate([sets[i] for i in some])
        start = np.cumsum([0, *(len(sets[i]) for i in some[:-1])])
        for k, row in enumerate(factors):
            key = np.zeros(len(some), np.uint64)
            for factor in row:
                key = scrambled(key * _ODD + np.minimum.reduceat(flat * factor, start))
            out[some, k] = key
    return out


def _table_rows(keys: int):
    """Rows (bucket, set) of all tables; what shares a bucket within the batch is joined up at once."""
    table = np.arange(keys * keys, dtype=np.uint64).reshape(1, keys, keys) * _ODD

    def run(batches):
        for batch in batches:
            own, first = np.unique(batch["set"].to_numpy(), return_index=True)
            if not len(own):
                continue
            both = np.frombuffer(b"".join(batch["keys"].take(pa.array(first)).to_pylist()), np.uint64).reshape(len(own), 2, keys)
            bucket = scrambled(both[:, 0, :, None] * _ODD + scrambled(both[:, 1, None, :] + table)).reshape(-1)
            member = np.repeat(own, keys * keys)
            order = np.argsort(bucket, kind="stable")
            bucket, member = bucket[order], member[order]
            new = np.concatenate(([True], bucket[1:] != bucket[:-1]))
            head = member[new][np.cumsum(new) - 1]
            # Only the first of a bucket goes on; each other one gets a bucket with the first alone.
            pair = np.unique(np.column_stack([head[~new], member[~new]]), axis=0)
            joint = scrambled(scrambled(pair[:, 0].view(np.uint64)) + pair[:, 1].view(np.uint64)) if len(pair) else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([bucket[new], joint, joint]).view(np.int64)),
                 pa.array(np.concatenate([member[new], pair[:, 0], pair[:, 1]]))], ["bucket", "set"])

    return run


def linked(sets: list[np.ndarray], similarity_pct: int) -> np.ndarray:
    """For each set the first one that it is connected with, by links of at least the similarity."""
    n, size = len(sets), np.array([len(s) for s in sets])
    shingles, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), size)
    place = np.cumsum(times > 1) - 1  # a shingle of one set alone is in no intersection
    keep = times[code] > 1
    row, code = row[keep], place[code[keep]]
    order = np.argsort(code, kind="stable")
    row, code = row[order], code[order]
    common = np.zeros((n, n))
    for a in range(0, int(code[-1]) + 1 if len(code) else 0, _COLUMNS):
        lo, hi = np.searchsorted(code, [a, a + _COLUMNS])
        has = np.zeros((n, min(_COLUMNS, int(code[-1]) + 1 - a)), np.float32)
        has[row[lo:hi], code[lo:hi] - a] = 1
        common += has @ has.T
    link = 100 * common >= similarity_pct * (size[:, None] + size - common)
    np.fill_diagonal(link, True)
    first = np.arange(n)
    while True:
        lower = np.where(link, first, n).min(1)
        if (lower == first).all():
            return first
        first = lower


def _compared(groups: DataFrame, by: list[str], similarity_pct: int) -> DataFrame:
    """Edges (a, b) that connect the similar sets within each group."""

    def run(table: pa.Table) -> pa.Table:
        own, at = np.unique(table["set"].to_numpy(), return_index=True)
        data = table["shingles"].to_pylist()
        first = linked([np.frombuffer(data[i], np.uint64) for i in at], similarity_pct)
        more = first != np.arange(len(own))
        return pa.table({"a": own[more], "b": own[first[more]]})

    return groups.groupBy(*by).applyInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    similarity_pct: int = 80,
    hashes: int = 3,
    missed: float = 1e-4,
) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of ``words``-word shingles have a Jaccard similarity of at
    least ``similarity_pct`` percent; a shorter text is a single shingle. ``component_id`` is the smallest id
    that links lead to, and ``kept`` marks the document that has it. Case of A-Z is ignored.
    Empty and NULL texts have no shingles and are linked with nothing. Repeated rows are kept as rows, a
    NULL id is passed on and loses against any other; other columns are dropped.

    Every link is confirmed on the full sets. A pair right at the threshold shares no bucket, and is
    overlooked, with probability ``missed``; the chance falls fast with the similarity.
    Sets are told apart by 64-bit hashes.
    """
    keys = collection_size(similarity_pct, hashes, missed)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).select(
        "id", F.xxhash64("id", "text").alias("source"), "text")

    def sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch["text"], words)
        size = pa.array([len(s) for s in sets], pa.int64())
        key = [k.tobytes() for k in collections(sets, keys, hashes)]
        return pa.RecordBatch.from_arrays(
            [batch["id"], batch["source"], size, pa.array(set_hashes(sets)), pa.array(key, pa.binary())],
            ["id", "source", "n_shingles", "set", "keys"])

    kind = rows.schema["id"].dataType.simpleString()
    sketches = written(rows.mapInArrow(mapped(sketch), f"id {kind}, source long, n_shingles long, set long, keys binary"), "sketches")
    full = sketches.where("n_shingles > 0")

    # Whatever shares a bucket, directly or through others, forms a cluster.
    buckets = full.select("set", "keys").mapInArrow(_table_rows(keys), "bucket long, set long")
    shared = buckets.withColumn("first", F.min("set").over(Window.partitionBy("bucket"))).where("set != first").select("set", "first")
    near = components(shared)
    near = near.unionByName(near.select(F.col("v").alias("u"), "v").distinct())
    blocks = near.groupBy("v").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = full.groupBy(F.col("set").alias("u")).agg(F.min("source").alias("source")).join(near, "u").join(blocks, "v").select(
        "source", F.col("v").alias("cluster"), "blocks", F.pmod(F.xxhash64("u"), "blocks").cast("int").alias("block"))

    def shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch["text"], words)
        return pa.RecordBatch.from_arrays(
            [batch["cluster"], batch["blocks"], batch["block"], pa.array(set_hashes(sets)), pa.array([s.tobytes() for s in sets], pa.binary())],
            ["cluster", "blocks", "block", "set", "shingles"])

    sets = written(rows.select("source", "text").join(members, "source").select("cluster", "blocks", "block", "text").mapInArrow(
        mapped(shingles), "cluster long, blocks int, block int, set long, shingles binary"), "shingle_sets")
    links = components(_compared(sets, ["cluster", "block"], similarity_pct))

    # Clusters of several blocks: most of their sets are connected by now. What is
    # outside the largest component is compared with the whole cluster.
    large = sets.where("blocks > 1")
    if not large.isEmpty():
        placed = large.select("cluster", "blocks", "set").distinct().join(links, F.col("set") == F.col("u"), "left").select(
            "cluster", "set", F.coalesce("v", "set").alias("part"))
        largest = placed.groupBy("cluster", "part").count().groupBy("cluster").agg(
            F.max_by("part", F.struct("count", "part")).alias("largest"), (F.sum("count") - F.max("count")).alias("others"))
        others = placed.join(largest, "cluster").where("part != largest").select(
            "set", F.ceil(F.col("others") / BLOCK).cast("int").alias("turns")).withColumn("turn", F.pmod(F.xxhash64("set", F.lit(1)), "turns").cast("int"))
        turns = largest.where("others > 0").select("cluster", F.ceil(F.col("others") / BLOCK).cast("int").alias("turns"))
        every = large.join(turns, "cluster").select(
            "cluster", "set", "shingles", "block", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"))
        asked = large.join(others, "set").select(
            "cluster", "set", "shingles", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "turn")
        more = _compared(every.unionByName(asked), ["cluster", "block", "turn"], similarity_pct)
        links = components(links.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(more))

    slim = full.select("id", "set")
    ids = slim.groupBy("set").agg(F.min("id").alias("least")).join(links, F.col("set") == F.col("u"), "left").select(
        "set", "least", F.coalesce("v", "set").alias("part"))
    # Only sets that are linked with others need the smallest id of their component.
    parts = ids.groupBy("part").agg(F.min("least").alias("component"))
    found = ids.join(parts, "part").select("set", "component")
    return sketches.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set")).alias("set")).join(found, "set", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"),
    ).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
