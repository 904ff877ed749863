"""Score texts with a probabilistic suffix tree learned from the corpus.

The tree predicts the next byte from the longest context it has kept. A
context is kept if it is frequent enough and its next-byte distribution diverges from that of
the context one byte shorter; distributions are smoothed towards the shorter
context. Word frequencies of the whole training part give a second, plain score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.files import written
from marketlens.llm.text import LOWER, Words, joined, slices

#: Longest context in bytes.
DEPTH = 4

#: Bits of a byte's class; contexts are told apart by classes, predictions by bytes.
_BITS = 6

#: Each letter, blank, full stop and comma is a class of its own, as are newline, digits and
#: other marks; bytes beyond ASCII go by their last five bits.
_CLASSES = np.full(256, 31, np.uint8)
_CLASSES[ord("0") : ord("9") + 1] = 30
_CLASSES[[ord(c) for c in "\n ,."]] = range(26, 30)
_CLASSES[ord("a") : ord("z") + 1] = range(26)
_CLASSES[128:] = 32 + np.arange(128) % 32

#: A kept context stands at the square root of all positions, divided by this, or more. So the tree grows with
#: the corpus, by its square root at most, and still fits a task: four times the text, up to twice the contexts.
ROOT_SHARE = 200

#: Smallest Kullback-Leibler divergence, in bits, from the shorter context.
MIN_DIVERGENCE = 0.02

#: Weight of the shorter context's distribution, in observations.
SMOOTHING = 4.0

#: Words that make up this share of all tokens or more go to every task; there are at most 1 / share of them.
FREQUENT_SHARE = 1e-5

_SLICE = 4 << 20


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the classes of the DEPTH bytes before it as one number, and the texts' offsets.

    The byte takes the lowest bits, then come the classes, the nearest first.
    Every text ends in a newline and starts as if after newlines.
    """
    data, offsets = joined(texts)
    data = LOWER[data]
    known, blank = _CLASSES[data].astype(np.uint32), np.uint32(_CLASSES[10])
    out = data.astype(np.uint32)
    for k in range(1, DEPTH + 1):
        before = np.full(len(data), blank, np.uint32)
        before[k:] = known[:-k]
        for j in range(k):  # the first bytes of a text do not see the text before it
            at = offsets[:-1] + j
            before[at[at < offsets[1:]]] = blank
        out |= before << np.uint32(8 + _BITS * (k - 1))
    return out, offsets


@dataclass
class SuffixTree:
    """``state[context]`` is the longest kept suffix of each full context, ``log10`` its next-byte distribution.

    ``column`` is the place of each byte in ``log10``; bytes that never occurred are equally likely and share one.
    """

    contexts: list[tuple[int, int]]
    log10: np.ndarray
    column: np.ndarray

    @classmethod
    def fit(cls, counts: list[dict[int, np.ndarray]], min_divergence: float = MIN_DIVERGENCE) -> SuffixTree:
        """``counts[d]``: for each frequent context of d bytes, how often each byte follows."""
        root = counts[0].get(0, np.zeros(256))
        smooth = {(0, 0): (root + 1) / (root.sum() + 256)}
        keep = {(0, 0)}
        for d in range(1, len(counts)):
            for context, n in counts[d].items():
                shorter = smooth[d - 1, context & ((1 << _BITS * (d - 1)) - 1)]
                smooth[d, context] = p = (n + SMOOTHING * shorter) / (n.sum() + SMOOTHING)
                if (p * np.log2(p / shorter)).sum() >= min_divergence:
                    for k in range(d + 1):  # with all its suffixes, so that the tree has no holes
                        keep.add((k, context & ((1 << _BITS * k) - 1)))
        contexts = sorted(keep)
        used = root > 0
        column = np.where(used, np.cumsum(used) - 1, used.sum()).astype(np.uint8)
        first = np.unique(column, return_index=True)[1]
        return cls(contexts, np.log10([smooth[c][first] for c in contexts]).astype(np.float32), column)

    def states(self) -> np.ndarray:
        table = np.zeros(1 << _BITS * DEPTH, np.uint16 if len(self.contexts) < 65536 else np.uint32)
        for i, (d, context) in enumerate(self.contexts):  # longer contexts come later and win
            table.reshape(-1, 1 << _BITS * d)[:, context] = i
        return table


def _tree(train_grams: DataFrame, root_share: float) -> SuffixTree:
    """Count contexts of every length in Spark; only the frequent ones reach the driver."""
    by_depth = train_grams.select(
        "n", F.explode(F.array(*(F.struct(F.lit(d).alias("d"), F.col("gram").bitwiseAND((1 << 8 + _BITS * d) - 1).alias("gram"))
                                 for d in range(DEPTH + 1)))).alias("g"),
    ).groupBy("g.d", "g.gram").agg(F.sum("n").alias("n")).withColumn("context", F.shiftright("gram", 8))
    by_depth = written(by_depth, "contexts")
    total = by_depth.where("d = 0").agg(F.sum("n")).first()[0] or 0
    frequent = by_depth.groupBy("d", "context").agg(F.sum("n").alias("all")).where(F.col("all") >= total**0.5 / root_share)
    rows = by_depth.join(frequent, ["d", "context"]).select("d", "context", "gram", "n").toArrow()
    counts: list[dict[int, np.ndarray]] = [{} for _ in range(DEPTH + 1)]
    for d, context, gram, n in zip(*(c.to_pylist() for c in rows.columns)):
        counts[d].setdefault(context, np.zeros(256))[gram & 255] = n
    return SuffixTree.fit(counts)


def scored_texts(
    docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", root_share: float = ROOT_SHARE,
) -> DataFrame:
    """Learn from the documents that are not ``held_out`` and score all.

    One row per document: ``held_out``, ``n_tokens`` (words and an end), ``n_known`` (of
    them seen in training), ``train_tokens``, ``base_score`` (log10 probability under word frequencies, each
    raised by one) and ``score`` (log10 probability of the text under the suffix tree).
    NULL text counts as empty: an end alone. Without any training text the
    tree is uniform. NULL and repeated ids are passed on; case is ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def count(batches):
        for batch in batches:
            for part in slices(batch, "text", _SLICE):
                found = [np.unique(Words(part["text"], fold=True).hash.view(np.int64), return_counts=True)]
                every = [np.unique(grams(p["text"])[0], return_counts=True) for p in slices(part)]
                found += every
                for k, (key, n) in enumerate(found):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(key), k > 0)), pa.array(key.astype(np.int64)), pa.array(n)], ["is_gram", "key", "n"])

    train = rows.where("not held_out")
    counts = written(
        train.select("text").mapInArrow(count, "is_gram boolean, key long, n long").groupBy("is_gram", "key").agg(F.sum("n").alias("n")),
        "corpus_counts")
    words = counts.where("not is_gram").select(F.col("key").alias("hash"), F.col("n").alias("c"))
    ends = train.count()
    n_words, distinct = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    total = n_words + ends
    floor = np.log10(total + distinct + (ends > 0) + 1)
    top = words.where(F.col("c") >= FREQUENT_SHARE * total).toArrow()
    order = np.argsort(top["hash"].to_numpy())
    common, common_c = top["hash"].to_numpy()[order], top["c"].to_numpy()[order]
    tree = _tree(counts.where("is_gram").select(F.col("key").alias("gram"), "n"), root_share)

    def score(batches):
        state = tree.states()
        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, "text", _SLICE):
                chunk, number, n = (task << 32) + number, number + 1, part.num_rows
                logs = []
                for p in slices(part):
                    gram, offsets = grams(p["text"])
                    sums = np.concatenate(([0.0], np.cumsum(tree.log10[state[gram >> np.uint32(8)], tree.column[gram & np.uint32(255)]], dtype=np.float64)))
                    logs.append(np.diff(sums[offsets]))
                w = Words(part["text"], fold=True)
                key = w.hash.view(np.int64)
                at = np.minimum(np.searchsorted(common, key), max(len(common) - 1, 0))
                known = common[at] == key if len(common) else np.zeros(len(key), bool)
                plain = np.bincount(w.text[known], np.log10(common_c[at[known]] + 1.0), n).astype(np.float64)  # whole numbers if no word is known
                seen = np.bincount(w.text[known], minlength=n)
                nothing = lambda size, t: pa.nulls(size, t)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, chunk)), pa.array(np.arange(n, dtype=np.int32)), part["id"], part["held_out"],
                     pa.array(w.count + 1), pa.array(seen.astype(np.int64)), pa.array(plain), pa.array(np.concatenate(logs)),
                     nothing(n, pa.int64()), nothing(n, pa.binary())], names)
                # Rarer words: for each, the rows of this chunk that it stands in, once per occurrence.
                rare = np.flatnonzero(~known)
                rare = rare[np.argsort(key[rare], kind="stable")]
                if len(rare):
                    first = np.flatnonzero(np.concatenate(([True], np.diff(key[rare]) != 0)))
                    ends_at = np.append(first, len(rare)).astype(np.int32) * 4
                    places = pa.Array.from_buffers(
                        pa.binary(), len(first), [None, pa.py_buffer(ends_at), pa.py_buffer(w.text[rare].astype("<u4"))])
                    size = len(first)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(size, chunk)), nothing(size, pa.int32()), nothing(size, part["id"].type), nothing(size, pa.bool_()),
                         *[nothing(size, pa.int64())] * 2, *[nothing(size, pa.float64())] * 2, pa.array(key[rare][first]), places], names)

    names = ["chunk", "row", "id", "held_out", "n_tokens", "seen", "plain", "score", "hash", "places"]
    both = written(rows.mapInArrow(score, (
        f"chunk long, row int, id {kind}, held_out boolean, n_tokens long, seen long, plain double, score double, hash long, places binary")),
        "text_scores")

    def add_up(table: pa.Table) -> pa.Table:
        c = np.log10(table["c"].to_numpy() + 1.0)
        places = [np.frombuffer(x, "<u4") for x in table["places"].to_pylist()]
        flat = np.concatenate(places)
        seen = np.bincount(flat)
        found = np.flatnonzero(seen)
        return pa.table({
            "chunk": pa.array(np.full(len(found), table["chunk"][0].as_py())), "row": pa.array(found.astype(np.int32)),
            "more_seen": pa.array(seen[found]), "more": pa.array(np.bincount(flat, np.repeat(c, [len(p) for p in places]))[found])})

    rare_words = both.where("hash is not null").select("chunk", "hash", "places")
    more = rare_words.join(words.where(F.col("c") < FREQUENT_SHARE * total), "hash").select("chunk", "c", "places").groupBy("chunk").applyInArrow(
        add_up, "chunk long, row int, more_seen long, more double")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    return both.where("row is not null").join(more, ["chunk", "row"], "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("seen") + zero("more_seen") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("plain") + zero("more") + float(np.log10(ends + 1)) - F.col("n_tokens") * float(floor)).alias("base_score"),
        "score")
