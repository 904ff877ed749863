"""Token counts by byte-pair merging, without producing token ids.

A word starts as a linked list of characters; a heap gives the adjacent pair
of lowest rank, which is merged, until no pair is in the vocabulary. The
count is the number of initial symbols less the merges.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.text import mapped, per_text
from marketlens.llm.tokens import TOKEN_SLICE_BYTES, distinct_pieces

#: Distinct pieces whose counts a worker remembers before it starts afresh.
REMEMBERED = 800_000


class MergeCounter:
    """Counts the tokens of a SentencePiece byte-pair model with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = m = SentencePieceProcessor(model_file=path)
        self.rank = {
            m.id_to_piece(i): -m.get_score(i)
            for i in range(m.get_piece_size())
            if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))
        }
        # Two bytes that are neighbours in no vocabulary entry are never merged: texts are cut there.
        self.apart = np.ones((256, 256), bool)
        self.apart[:, 0x80:0xC0] = False  # not inside a character
        for piece in self.rank:
            b = np.frombuffer(piece.encode(), np.uint8)
            self.apart[b[:-1], b[1:]] = False
        self.known: dict[str, int] = {}

    def cuts(self, data: np.ndarray) -> np.ndarray:
        start = np.zeros(len(data), bool)
        start[1:] = self.apart[data[:-1], data[1:]]
        return start

    def count(self, word: str) -> int:
        """Tokens of a stretch of normalised text."""
        rank, n = self.rank, len(word)
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank.get(word[i : i + 2])) is not None]
        heapify(heap)
        after = list(range(1, n + 1))  # where the symbol that starts here ends; 0 once merged into another
        before = list(range(-1, n))  # where the symbol before it starts
        merges = 0
        while heap:
            _, left, end = heappop(heap)
            middle = after[left]
            if not middle or middle >= n or after[middle] != end:
                continue
            merges += 1
            after[left], after[middle] = end, 0
            if end < n:
                before[end] = left
                if (r := rank.get(word[left : after[end]])) is not None:
                    heappush(heap, (r, left, after[end]))
            if left and (r := rank.get(word[before[left] : end])) is not None:
                heappush(heap, (r, before[left], end))
        # A lone character outside the vocabulary falls back to its bytes.
        spare = sum(
            len(c.encode()) - 1 for i, c in enumerate(word) if c not in rank and after[i] == i + 1
        ) if not all(map(rank.__contains__, word)) else 0
        return n - merges + spare

    def counts(self, words: list[str]) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known = {}
        for w in words:
            if w not in self.known:
                self.known[w] = self.count(w)
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))


@lru_cache(2)
def _counter(path: str) -> MergeCounter:
    return MergeCounter(path)


def token_counts(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 4096
) -> DataFrame:
    """One row per document: ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Counts are those of the model's own library for the whole text, without
    begin and end tokens. NULL text counts as empty and has no tokens. NULL
    and repeated ids are passed on; other columns are dropped.
    ``model_path`` must exist on every executor.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        counter = _counter(model_path)
        texts = batch["text"].to_pylist()
        pieces, codes, bounds = distinct_pieces(pa.array([counter.model.normalize(t) for t in texts], pa.string()), counter.cuts)
        n = per_text(counter.counts(pieces)[codes], bounds)
        size = pa.array([len(t.encode()) for t in texts], pa.int64())
        return pa.RecordBatch.from_arrays(
            [batch["id"], size, pa.array(n), pa.array(n > limit)], ["id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(mapped(work, most=TOKEN_SLICE_BYTES), f"id {kind}, n_bytes long, n_tokens long, over_limit boolean").withColumnRenamed("id", id_col)
