"""Find and remove benchmark passages in documents with a suffix automaton.

The benchmark items go into a generalised suffix automaton over words. A
document's words are streamed through it while the length of the longest
match that ends at each word is tracked; a match as long as a window (13 words, or a whole
shorter item) marks its words.
"""

from __future__ import annotations

import hashlib
import pickle
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.files import located, new_folder, written
from marketlens.llm.text import ALPHANUMERIC, Words, mapped, per_text, slices

WINDOW = 13

#: Words of benchmark text in one automaton; a larger benchmark gets several, used one after another.
BLOCK_WORDS = 200_000


class SuffixAutomaton:
    """All runs of words of a set of items; ``windows`` says which of them count as a hit."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int):
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(h for _, h in items)]))
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.shortest = min([window, *(len(h) for _, h in items)])
        coded = [(item, np.searchsorted(self.vocabulary, h).tolist()) for item, h in items]
        for _, words in coded:
            last = 0
            for w in words:
                last = self._extend(last, w)
        own: list[dict[int, set[str]]] = [{} for _ in self.next]
        for item, words in coded:
            need = min(window, len(words))
            for _, state, length in self.matches(words):
                if length >= need:
                    while self.length[self.link[state]] >= need:
                        state = self.link[state]
                    own[state].setdefault(need, set()).add(item)
        # A state's strings end in all strings of its suffix link, so it inherits their windows.
        self.windows: list[tuple[tuple[int, frozenset[str]], ...]] = [()] * len(own)
        for s in sorted(range(1, len(own)), key=self.length.__getitem__):
            self.windows[s] = self.windows[self.link[s]] + tuple((n, frozenset(i)) for n, i in own[s].items())

    def _new(self, length: int, link: int, follow: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(follow)
        return len(self.next) - 1

    def _home(self, state: int, word: int) -> int:
        """The state of ``state``'s longest string followed by ``word``, split off if it shares one."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        twin = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = twin
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = twin
            state = self.link[state]
        return twin

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._home(last, word)
        new = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._home(last, word)
        return new

    def matches(self, words):
        """(position, state, length of the longest match ending there) for each word."""
        state = length = 0
        for i, w in enumerate(words):
            while w not in self.next[state] and state:
                state = self.link[state]
                length = self.length[state]
            if w in self.next[state]:
                state = self.next[state][w]
                length += 1
            yield i, state, length

    def hits(self, words: Words, hit: np.ndarray, items: dict[int, set[str]]) -> None:
        """Mark the words inside windows in ``hit`` and add the windows' items by text."""
        if not len(self.vocabulary):
            return
        code = np.minimum(np.searchsorted(self.vocabulary, words.hash), len(self.vocabulary) - 1)
        known = self.vocabulary[code] == words.hash
        # Only runs of benchmark words within one text can hold a window.
        edge = np.concatenate(([True], ~known[1:] | ~known[:-1] | (np.diff(words.text) != 0), [True]))
        cut = np.flatnonzero(edge) if len(known) else np.zeros(1, int)
        long = np.flatnonzero((np.diff(cut) >= self.shortest) & known[cut[:-1]])
        for a, b in zip(cut[long].tolist(), cut[long + 1].tolist()):
            for i, state, length in self.matches(code[a:b].tolist()):
                for need, found in self.windows[state]:
                    if need <= length:
                        hit[a + i + 1 - need : a + i + 1] = True
                        items.setdefault(int(words.text[a]), set()).update(found)


def build_automata(items: DataFrame, id_col: str, text_col: str, window: int, block_words: int = BLOCK_WORDS) -> list[str]:
    """Write the automata of the benchmark to the shared folder, in tasks; only their paths come back."""
    folder = new_folder(items.sparkSession, "benchmark_automata")

    def read(batches):
        task, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch):
                w = Words(part["text"], ALPHANUMERIC, fold=True)
                ends = at + w.bounds[1:]
                at += len(w.hash)
                words = pa.Array.from_buffers(
                    pa.large_binary(), part.num_rows, [None, pa.py_buffer(w.bounds.astype(np.int64) * 8), pa.py_buffer(w.hash)])
                yield pa.RecordBatch.from_arrays(
                    [part["item"], words.cast(pa.binary()), pa.array(np.full(part.num_rows, task, np.int64)), pa.array(ends.astype(np.int64))],
                    ["item", "words", "task", "upto"])

    def build(table: pa.Table) -> pa.Table:
        block = [(i, np.frombuffer(w, np.uint64)) for i, w in zip(table["item"].to_pylist(), table["words"].to_pylist())]
        name = uuid.uuid4().hex  # a repeated task writes a file of its own
        fs, root = located(folder)
        with fs.open_output_stream(f"{root}/{name}") as f:
            f.write(pickle.dumps(SuffixAutomaton(block, window)))
        return pa.table({"path": [f"{folder}/{name}"]})

    rows = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = written(rows.mapInArrow(read, "item string, words binary, task long, upto long"), "benchmark_words").where("length(words) > 0")
    # Blocks are cut from the words of all tasks in a row; the window has one row for each task.
    earlier = F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = rows.groupBy("task").agg(F.max("upto").alias("n")).select("task", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    block = F.floor((F.col("earlier") + F.col("upto") - 1) / block_words)
    built = rows.join(F.broadcast(tasks), "task").select(block.alias("block"), "item", "words").groupBy("block").applyInArrow(build, "path string")
    return [r.path for r in built.collect()]


@lru_cache(1)
def _automaton(uri: str) -> SuffixAutomaton:
    fs, path = located(uri)
    with fs.open_input_stream(path) as f:
        return pickle.loads(f.read())


COLUMNS = "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, clean_text string"


def contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    min_pct: int = 5,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """One row per document: its words, those inside benchmark windows, and which items they come from.

    A document is ``contaminated`` if hit words make up ``min_pct`` percent
    or more. ``clean_text`` is then its text without the hit spans, else NULL.
    Case and punctuation do not matter. NULL text has no words; items without
    words match nothing; an item without an id counts under the id ''.
    Repeated ids are kept as rows of their own; other columns are dropped.
    """
    paths = build_automata(items, item_col, item_text_col, window, block_words)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        w = Words(batch["text"], ALPHANUMERIC, fold=True)
        hit, found = np.zeros(len(w.start), bool), {}
        for path in paths:
            _automaton(path).hits(w, hit, found)
        n_hit = per_text(hit, w.bounds)
        bad = (n_hit > 0) & (100 * n_hit >= min_pct * w.count)
        names = [sorted(found.get(i, ())) for i in range(batch.num_rows)]
        kept: list[str | None] = [None] * batch.num_rows
        for i in np.flatnonzero(bad).tolist():
            inside = np.flatnonzero(hit[w.bounds[i] : w.bounds[i + 1]]) + w.bounds[i]
            keep = np.ones(w.offsets[i + 1] - w.offsets[i] - 1, bool)
            for k in inside.tolist():  # with what stands between two hit words
                to = w.start[k + 1] if k + 1 < w.bounds[i + 1] and hit[k + 1] else w.end[k]
                keep[w.start[k] - w.offsets[i] : to - w.offsets[i]] = False
            kept[i] = w.data[w.offsets[i] : w.offsets[i + 1] - 1][keep].tobytes().decode()
        return pa.RecordBatch.from_arrays(
            [
                batch["id"], pa.array(w.count), pa.array(n_hit), pa.array([len(x) for x in names], pa.int64()),
                pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in names]),
                pa.array(bad), pa.array(kept, pa.string()),
            ],
            ["id", *(c.split()[0] for c in COLUMNS.split(", "))],
        )

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(mapped(work), f"id {kind}, {COLUMNS}").withColumnRenamed("id", id_col)
