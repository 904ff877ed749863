"""Which tokens of two tokenizers cover the same stretches of text.

Both tokenise whole texts. Where tokens of both end at one byte, a group of tokens ends; all texts of a slice are
searched for such places at once.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.files import located, new_folder
from marketlens.llm.text import SLICE_BYTES, joined, mapped
from marketlens.llm.tokens import Encoded

#: Bytes of text aligned at a time; tokens and groups take many times the text's size.
ALIGN_SLICE_BYTES = SLICE_BYTES // 4


def _letters() -> dict[str, int]:
    """The byte for which each letter of a byte-level vocabulary stands.

    Printable bytes stand for themselves; the others, in order, for the characters from 256 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def byte_level_tokens(path: str) -> list[bytes]:
    """The bytes of each id of a byte-level tokenizer's JSON file."""
    letters = _letters()
    with open(path, encoding="utf-8") as f:
        data = json.load(f)
    out = {i: bytes(letters[c] for c in token) for token, i in data["model"]["vocab"].items() if all(c in letters for c in token)}
    return [out.get(i, b"") for i in range(max(out, default=-1) + 1)]


def piece_tokens(model) -> list[bytes]:
    """The bytes of each id of a SentencePiece model; none for control tokens."""
    out = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        out.append(b"" if model.is_control(i) or model.is_unknown(i) else bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
    return out


class Vocabulary:
    """Bytes of tokens by id."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = pa.array(tokens, pa.large_binary())
        self.size = np.array([len(t) for t in tokens], np.int64)

    def spells(self, ids: np.ndarray, text: np.ndarray) -> bool:
        """Whether the tokens make up the text."""
        return self.size[ids].sum() == len(text) and np.array_equal(np.frombuffer(self.tokens.take(pa.array(ids)).buffers()[2], np.uint8), text)


def _sums(sizes) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


class Aligner:
    """Aligns the tokens of a byte-level tokenizer (A) and a SentencePiece model (B)."""

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor

        self.a_path, self.model = a_path, SentencePieceProcessor(model_file=b_path)
        self.a, self.b = Vocabulary(byte_level_tokens(a_path)), Vocabulary(piece_tokens(self.model))
        # Every id as text with each of the marks that can follow it.
        self.ids = max(len(self.a.size), len(self.b.size))
        self.names = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(self.ids)])

    def align(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
        """For each text the number of A and B tokens, the groups and the links; none where the tokens do not spell the text."""
        spaced = pa.array([" " + t if t else "" for t in texts.to_pylist()], pa.string())
        found = Encoded(spaced, self.a_path, plain=True)
        data, offsets = joined(spaced)
        all_a, all_b = [], []
        for n, own in enumerate(self.model.encode([t[1:] for t in spaced.to_pylist()], num_threads=1)):
            a, b, text = found.ids(n), np.array(own, np.uint32), data[offsets[n] : offsets[n + 1] - 1]
            same = len(text) > 0 and self.a.spells(a, text) and self.b.spells(b, text)
            all_a.append(a if same else a[:0])
            all_b.append(b if same else b[:0])
        n_a, n_b = np.array([len(x) for x in all_a], np.int64), np.array([len(x) for x in all_b], np.int64)
        a, b = np.concatenate(all_a).astype(np.int64), np.concatenate(all_b).astype(np.int64)
        # Both spell the same bytes, so all texts are aligned as one; each ends with tokens of both.
        end_a, end_b = np.cumsum(self.a.size[a]), np.cumsum(self.b.size[b])
        met = np.zeros(end_a[-1] + 1 if len(a) else 0, np.uint8)
        met[end_a] = 1
        met[end_b] += 1
        last_a, last_b = met[end_a] == 2, met[end_b] == 2
        at_a, at_b = np.flatnonzero(last_a), np.flatnonzero(last_b)
        links = (a[at_a] << 32 | b[at_b]).astype("<i8")
        # A's tokens stand behind B's of all groups before theirs, B's behind A's of their own group too.
        named = np.empty(len(a) + len(b), np.int64)
        named[np.arange(len(a)) + np.append(0, at_b + 1)[_sums(last_a)[:-1]]] = a + self.ids * last_a
        mark = 2 * last_b
        mark[_sums(n_b)[1:][n_b > 0] - 1] = 3
        named[np.arange(len(b)) + np.append(at_a + 1, 0)[_sums(last_b)[:-1]]] = b + self.ids * mark
        names = self.names.take(pa.array(named))
        bounds = np.frombuffer(names.buffers()[1], np.int32)[_sums(n_a + n_b)] if len(named) else np.zeros(len(texts) + 1, np.int32)
        link_bounds = (8 * _sums(last_a)[_sums(n_a)]).astype(np.int32)
        return n_a, n_b, *(pa.Array.from_buffers(kind, len(texts), [None, pa.py_buffer(at), content]) for kind, at, content in (
            (pa.string(), bounds, names.buffers()[2]), (pa.binary(), link_bounds, pa.py_buffer(links))))


@lru_cache(1)
def _aligner(a_path: str, b_path: str) -> Aligner:
    return Aligner(a_path, b_path)


def aligned(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``n_a``, ``n_b``, ``groups`` and ``links``.

    ``a_path`` is the JSON file of a byte-level tokenizer, ``b_path`` a SentencePiece model that puts a space before
    every text; A gets that space too. ``groups`` holds the smallest stretches that begin and end with tokens of both, as
    ``a1,a2|b1;a3|b2,b3``. ``links`` has 8 bytes for each pair of tokens that end together: B's id, then A's, lowest byte first.
    Special strings are ordinary text. NULL and empty texts have no tokens, nor has a text that either
    tokenizer changes. Repeated rows and NULL ids are passed on; other columns are dropped. One long text is worked on at a time, in
    memory of some 100 times its size.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        n_a, n_b, groups, links = _aligner(a_path, b_path).align(batch["text"])
        return pa.RecordBatch.from_arrays([batch["id"], pa.array(n_a), pa.array(n_b), groups, links], ["id", "n_a", "n_b", "groups", "links"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(mapped(work, most=ALIGN_SLICE_BYTES), f"id {kind}, n_a long, n_b long, groups string, links binary").withColumnRenamed("id", id_col)


@lru_cache(1)
def _counts(uri: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    fs, path = located(uri)
    table = pq.read_table(path, filesystem=fs)
    link = table["link"].to_numpy().view(np.uint64)
    order = np.argsort(link)
    return link[order], table["n"].to_numpy()[order], table["best"].to_numpy()[order]


def with_link_counts(alignments: DataFrame) -> DataFrame:
    """``alignments`` with ``n_links``, ``n_best`` and ``count_sum`` instead of ``links``.

    A pair of ids counts as often as all rows together link it. ``n_best`` are the links of a document whose pair is, or
    ties for, the most frequent one of its B id; ``count_sum`` adds up the pairs' counts. The input is read twice, so write it first.

    Tokens that end together are spelt alike at the end: one is the end of the other. A vocabulary therefore has no more
    pairs than its tokens have bytes, whatever the corpus, and every task can hold the table of them.
    """

    def count(batches):
        link, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            new, times = np.unique(np.frombuffer(b"".join(batch["links"].to_pylist()), "<u8"), return_counts=True)
            link, place = np.unique(np.concatenate([link, new]), return_inverse=True)
            total = np.zeros(len(link), np.int64)
            np.add.at(total, place, np.concatenate([n, times]))
            n = total
        yield pa.RecordBatch.from_arrays([pa.array(link.view(np.int64)), pa.array(n)], ["link", "n"])

    counts = alignments.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    best = F.col("n") == F.max("n").over(Window.partitionBy(F.col("link").bitwiseAND(0xFFFFFFFF)))
    folder = new_folder(alignments.sparkSession, "token_links")
    counts.withColumn("best", best).write.parquet(f"{folder}/counts")

    def look_up(batches):
        link, n, best = _counts(f"{folder}/counts")
        for batch in batches:
            rows = []
            for data in batch["links"].to_pylist():
                at = np.searchsorted(link, np.frombuffer(data, "<u8"))
                rows.append((len(at), int(best[at].sum()), int(n[at].sum())))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in others), *(pa.array([r[i] for r in rows], pa.int64()) for i in range(3))], [*others, "n_links", "n_best", "count_sum"])

    slim = alignments.drop("n_links", "n_best", "count_sum")
    others = [c for c in slim.columns if c != "links"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in slim.schema if f.name != "links")
    return slim.mapInArrow(look_up, f"{schema}, n_links long, n_best long, count_sum long")
