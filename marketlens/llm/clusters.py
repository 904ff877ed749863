"""Centroid clustering of integer vectors over dictionaries of subvectors.

Vectors are cut into blocks of a few dimensions. A slice of many vectors holds few different
subvectors per block, so the slice is kept as a dictionary of them and one code per vector
and block, without loss. A round measures each distinct subvector against every centroid once; the distance of a vector is
the sum of what its codes name. All numbers are whole, so neither the order of the rows nor their partitioning changes anything.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.files import written

#: Dimensions of a block. Pairs repeat most: with v values per dimension there are at most v * v of them.
BLOCK = 2

#: Vectors that share dictionaries; few enough for codes of two bytes.
SLICE_VECTORS = 1 << 15

#: Larger components could make a squared distance overflow.
_LARGEST = 1 << 27


def whole(vectors: np.ndarray, scale: float) -> np.ndarray:
    """Components times ``scale``, rounded down."""
    scaled = np.floor(vectors.astype(np.float64) * scale)
    if np.abs(scaled).max(initial=0) > _LARGEST:
        raise ValueError(f"a vector has a component beyond {_LARGEST / scale:g}; its distances would not fit 64 bits")
    return scaled.astype(np.int64)


class Encoded:
    """A slice of vectors as codes into one dictionary of subvectors per block."""

    def __init__(self, codes: np.ndarray, subvectors: list[np.ndarray]):
        self.codes, self.subvectors = codes, subvectors

    @classmethod
    def of(cls, vectors: np.ndarray) -> Encoded:
        codes, subvectors = [], []
        for at in range(0, vectors.shape[1], BLOCK):
            part = vectors[:, at : at + BLOCK]
            # One number for each subvector: its place in the box that holds the whole block.
            low = part.min(0)
            span = part.max(0) - low + 1
            place = np.zeros(len(part), np.int64)
            for column, width in zip((part - low).T, span):
                place = place * width + column
            _, first, code = np.unique(place, return_index=True, return_inverse=True)
            codes.append(code.astype(np.uint16))
            subvectors.append(part[first])
        return cls(np.array(codes), subvectors)

    def to_row(self) -> tuple[bytes, list[bytes]]:
        return self.codes.tobytes(), [s.tobytes() for s in self.subvectors]

    @classmethod
    def from_row(cls, codes: bytes, subvectors: list[bytes], dims: int) -> Encoded:
        width = [min(BLOCK, dims - at) for at in range(0, dims, BLOCK)]
        return cls(
            np.frombuffer(codes, np.uint16).reshape(len(width), -1),
            [np.frombuffer(s, np.int64).reshape(-1, w) for s, w in zip(subvectors, width)])

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, the first of several, and the squared distance to it."""
        total = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        at = 0
        for code, own in zip(self.codes, self.subvectors):
            part = centroids[:, at : at + own.shape[1]]
            total += ((own[:, None] - part) ** 2).sum(2)[code]
            at += own.shape[1]
        cluster = total.argmin(1)
        return cluster, total[np.arange(len(total)), cluster]

    def sums(self, cluster: np.ndarray, k: int) -> np.ndarray:
        """Per cluster the number of its vectors, then the sum of each component."""
        out = [np.bincount(cluster, minlength=k)[:, None]]
        for code, own in zip(self.codes, self.subvectors):
            times = np.bincount(cluster * len(own) + code, minlength=k * len(own)).reshape(k, len(own))
            out.append(times @ own)
        return np.hstack(out)


def clustered(
    vectors: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64, scale: float = 64, seed: int = 1,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to ``k`` centroids; returns rows (id, ``cluster``, squared ``distance``) and the centroids.

    Components count as whole numbers, ``scale`` times as large and rounded down. Vectors that are NULL, of another
    length than ``dims``, or hold a NULL, NaN or infinity are left out; a component too large for exact distances is an error.
    The first centroids are the vectors whose ``seed:id`` has the smallest SHA-256; with fewer than ``k`` vectors there are fewer
    centroids. Each round moves every centroid to the mean of its vectors, rounded down; one without vectors stays.
    Of equally near centroids the first is taken. Repeated rows count each, NULL ids come last as first centroids;
    other columns are dropped.
    """
    v = F.col("vector")
    kept = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(
        (F.size(v) == dims) & F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), v).limit(k).collect()
    centroids = whole(np.array([r.vector for r in first]).reshape(-1, dims), scale)
    k = len(centroids)

    def encode(batches):
        def row(group):
            ids = pa.concat_arrays([b["id"] for b in group])
            data = np.concatenate([b["vector"].flatten().to_numpy().reshape(-1, dims) for b in group])
            codes, own = Encoded.of(whole(data, scale)).to_row()
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays([0, len(ids)], ids), pa.array([codes], pa.binary()), pa.array([own], pa.list_(pa.binary()))],
                ["ids", "codes", "subvectors"])

        group, held = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_VECTORS):
                part = batch.slice(at, SLICE_VECTORS)
                if held + part.num_rows > SLICE_VECTORS:
                    yield row(group)
                    group, held = [], 0
                group.append(part)
                held += part.num_rows
        if held:
            yield row(group)

    kind = kept.schema["id"].dataType.simpleString()
    slices = written(kept.mapInArrow(encode, f"ids array<{kind}>, codes binary, subvectors array<binary>"), "vector_slices")

    def read(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                yield batch["ids"].slice(i, 1).flatten(), Encoded.from_row(batch["codes"][i].as_py(), batch["subvectors"][i].as_py(), dims)

    for _ in range(rounds if k else 0):
        now = centroids

        def add(batches):
            total = np.zeros((k, dims + 1), np.int64)
            for _, part in read(batches):
                total += part.sums(part.nearest(now)[0], k)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

        sums = np.zeros(k * (dims + 1), np.int64)
        for place, total in slices.mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
            sums[place] = total
        count, sums = np.hsplit(sums.reshape(k, -1), [1])
        centroids = np.where(count > 0, sums // np.maximum(count, 1), now)

    def assign(batches):
        for ids, part in read(batches):
            cluster, distance = part.nearest(centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    return slices.mapInArrow(assign, f"id {kind}, cluster int, distance long").withColumnRenamed("id", id_col), centroids
