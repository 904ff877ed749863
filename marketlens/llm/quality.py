"""Quality rules by repetition coverage: how much of a text repeats itself."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.text import SPACES, Words, mapped, per_text, repeated, runs, scrambled

#: Largest share of word characters, in percent, that may lie in n-grams seen before in the text, by n.
#: Documents labelled as good stay below them: those that pass the base rule reach 10.2 percent up to 9 words, 8.9 at 10.
NGRAM_LIMITS = {5: 15, 6: 14, 7: 13, 8: 12, 9: 11, 10: 10}

#: The same for lines seen before.
LINE_LIMIT = 30

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

COLUMNS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"


def quality_verdicts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 10,
    max_repeat_pct: int = 20,
    ngram_limits: dict[int, int] = NGRAM_LIMITS,
    line_limit: int = LINE_LIMIT,
) -> DataFrame:
    """One row per document with its counts and whether it is worth keeping.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_pct`` percent of them in five-word windows that occur twice.
    ``kept``: not so, and the characters inside n-grams and lines that
    occurred before stay within their limits. NULL text counts as empty and
    fails; a NULL or repeated id is passed on as it is; other columns are dropped.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        w = Words(batch["text"])
        lead = (w.data & 0xC0) != 0x80  # one for each character
        chars = np.concatenate(([0], np.cumsum(lead & ~SPACES[w.data], dtype=np.int64)))
        word_chars = np.diff(chars[w.offsets])
        size = chars[w.end] - chars[w.start]

        def covered(n: int, later_only: bool) -> np.ndarray:
            at, key = w.windows(n)
            often, later = repeated(key ^ scrambled(w.text[at].astype(np.uint64)))
            at = at[later if later_only else often]
            edge = np.zeros(len(w.start) + 1, np.int32)
            np.add.at(edge, at, 1)
            np.add.at(edge, at + n, -1)
            return np.cumsum(edge[:-1]) > 0

        start, end = runs(w.data != 10)
        line_chars = chars[end] - chars[start]
        start, end, line_chars = (x[line_chars > 0] for x in (start, end, line_chars))
        line_text = np.searchsorted(w.offsets, start, "right") - 1
        _, again = repeated(w.hasher.of(start, end) ^ scrambled(line_text.astype(np.uint64)))
        n_texts = batch.num_rows
        n_repeat = per_text(covered(5, False), w.bounds)
        failed = (w.count < min_words) | (100 * n_repeat > max_repeat_pct * w.count)
        good = ~failed & (100 * np.bincount(line_text, line_chars * again, n_texts) <= line_limit * word_chars)
        for n, limit in ngram_limits.items():
            good &= 100 * per_text(covered(n, True) * size, w.bounds) <= limit * word_chars
        return pa.RecordBatch.from_arrays(
            [
                batch["id"], pa.array(w.count), pa.array(word_chars),
                pa.array(per_text(SYMBOLS[w.data], w.offsets)),
                pa.array(np.bincount(line_text, again, n_texts).astype(np.int64)),
                pa.array(n_repeat), pa.array(failed), pa.array(good),
            ],
            ["id", *(c.split()[0] for c in COLUMNS.split(", "))],
        )

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(mapped(work), f"id {kind}, {COLUMNS}").withColumnRenamed("id", id_col)
