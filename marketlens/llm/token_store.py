"""Token ids of a corpus as compact binary files, and back.

Ids are replaced by their frequency rank, so common tokens get small numbers,
and each number takes one to four bytes. The lengths stand apart from the
numbers, in control bytes that hold four lengths each; a reader finds all
places in one table lookup, without a branch per token.

A store is a folder with ``ranks`` (the token id of each rank, unsigned
32-bit), one binary file per partition, and ``index``, a Parquet table with
the place of every document: part, offset and length in bytes, number of ids.
"""

from __future__ import annotations

import uuid
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.files import located, new_folder, written
from marketlens.llm.text import mapped
from marketlens.llm.tokens import Encoded

#: Bytes of each of the four numbers that a control byte describes.
_LENGTHS = np.array([[(c >> 2 * k & 3) + 1 for k in range(4)] for c in range(256)], np.uint8)


def packed(numbers: np.ndarray) -> bytes:
    """Control bytes, then the numbers' own bytes, lowest first."""
    n = len(numbers)
    size = 1 + (numbers > 0xFF) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    code = np.zeros(-(-n // 4) * 4, np.uint8)
    code[:n] = size - 1
    control = (code.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    used = np.arange(4) < size[:, None]
    return control.tobytes() + numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpacked(data: np.ndarray, n: int) -> np.ndarray:
    """The n numbers of ``packed``."""
    control, body = data[: -(-n // 4)], data[-(-n // 4) :]
    size = _LENGTHS[control].reshape(-1)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < size[:, None]] = body
    return out.view("<u4").reshape(-1)


@lru_cache(1)
def _ranks(uri: str) -> np.ndarray:
    fs, path = located(uri)
    with fs.open_input_stream(path) as f:
        return np.frombuffer(f.read(), "<u4")


def write_tokens(
    docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None,
    id_col: str = "doc_id", text_col: str = "text",
) -> str:
    """Tokenise whole texts and write them in ascending order of id; returns the folder.

    Each document ends with ``end_id``. NULL text counts as empty, so it is
    ``end_id`` alone; NULL ids come first; rows with equal ids are all written. A task that
    runs again writes a new file, and the index names only files of tasks that succeeded.
    """
    spark = docs.sparkSession
    folder = folder or new_folder(spark, "tokens")

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = Encoded(batch["text"], tokenizer_path)
        ids = [np.append(found.ids(i), np.uint32(end_id)).astype("<u4") for i in range(batch.num_rows)]
        # Two bytes an id where they suffice: this table is written and shuffled.
        ids = [x.astype("<u2") if x.max() < 65536 else x for x in ids]
        return pa.RecordBatch.from_arrays(
            [batch["id"], pa.array([len(x) for x in ids], pa.int32()), pa.array([x.tobytes() for x in ids], pa.binary())],
            ["id", "n", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    encoded = written(rows.mapInArrow(mapped(encode), f"id {kind}, n int, ids binary"), "token_ids")

    def ids_of(n: int, data: bytes) -> np.ndarray:
        return np.frombuffer(data, "<u4" if len(data) == 4 * n else "<u2")

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            ids = [ids_of(n, data) for n, data in zip(batch["n"].to_pylist(), batch["ids"].to_pylist())]
            more = np.bincount(np.concatenate([np.zeros(0, "<u2"), *ids]))
            if len(more) > len(total):
                total, more = more, total
            total[: len(more)] += more
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["token", "n"])

    # At most one row per vocabulary entry reaches the driver.
    used = encoded.select("n", "ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    order = np.array([t for t, _ in sorted(used.collect(), key=lambda r: (-r[1], r[0]))], "<u4")
    fs, root = located(folder)
    with fs.open_output_stream(f"{root}/ranks") as f:
        f.write(order.tobytes())

    def write(batches):
        ids = _ranks(f"{folder}/ranks")
        rank = np.zeros(int(ids.max(initial=0)) + 1, np.uint32)
        rank[ids] = np.arange(len(ids))
        fs, root = located(folder)
        part, name, at, first = TaskContext.get().partitionId(), uuid.uuid4().hex, 0, 0
        out = None
        for batch in batches:
            if out is None:
                out = fs.open_output_stream(f"{root}/{name}")
            if not batch.num_rows:
                continue
            rows = []
            for n, data in zip(batch["n"].to_pylist(), batch["ids"].to_pylist()):
                block = packed(rank[ids_of(n, data)])
                out.write(block)
                rows.append((part, name, at, len(block), first, n))
                at, first = at + len(block), first + n
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.string(), *[pa.int64()] * 4)))],
                ["id", "part", "file", "at", "size", "first", "n"])
        if out is not None:
            out.close()

    index = encoded.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(
        write, f"id {kind}, part int, file string, at long, size long, first long, n long")
    index.withColumnRenamed("id", id_col).write.parquet(f"{folder}/index")
    return folder


def read_tokens(spark, folder: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document of a store: id, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers) and ``token_ids``.
    """
    index = spark.read.parquet(f"{folder}/index").withColumnRenamed(id_col, "id")
    # One row per file: where its first id stands in the whole corpus.
    before = index.groupBy("part").agg(F.sum("n").alias("ids")).select(
        "part", F.coalesce(F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    kind = index.schema["id"].dataType.simpleString()

    def read(batches):
        ids = _ranks(f"{folder}/ranks")
        fs, root = located(folder)
        for batch in batches:
            rows = batch.select(["file", "at", "size", "n"]).to_pylist()
            crc, found, a = [], [], 0
            while a < len(rows):  # neighbours in a file are read at once, up to 4 MB
                b, begin = a + 1, rows[a]["at"]
                while b < len(rows) and rows[b]["file"] == rows[a]["file"] and rows[b]["at"] == rows[b - 1]["at"] + rows[b - 1]["size"] and rows[b]["at"] - begin < 4 << 20:
                    b += 1
                with fs.open_input_file(f"{root}/{rows[a]['file']}") as f:
                    data = np.frombuffer(f.read_at(rows[b - 1]["at"] + rows[b - 1]["size"] - begin, begin), np.uint8)
                for r in rows[a:b]:
                    tokens = ids[unpacked(data[r["at"] - begin : r["at"] - begin + r["size"]], r["n"])]
                    crc.append(zlib.crc32(tokens.tobytes()))
                    found.append(tokens)
                a = b
            bounds = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.int32), *found]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["part"], batch["first"], batch["n"], pa.array(crc, pa.int64()), pa.ListArray.from_arrays(bounds, flat)],
                ["id", "part", "first", "n_tokens", "ids_crc32", "token_ids"])

    back = index.mapInArrow(read, f"id {kind}, part int, first long, n_tokens long, ids_crc32 long, token_ids array<int>")
    return back.join(before, "part").select(
        F.col("id").alias(id_col), (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "token_ids")
