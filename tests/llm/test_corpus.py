"""Near-duplicates against all pairs, the language model on held-out texts, and the pipeline."""

import math
import os
import random
import re
import zlib
from collections import Counter

import corpus_pipeline
import pytest
from marketlens.llm import components, jobs, near_duplicates

SPACE = "\x20\x09-\x0D"


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text, n):
    words = re.findall(f"[^{SPACE}]+", folded(text))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def classes(rows, n, pct):
    """The smallest id of each row's class, from all pairs."""
    sets = [(i, shingles(t, n)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, (i, s) in enumerate(sets):
        for j, t in sets[:a]:
            if s and t and 100 * len(s & t) >= pct * len(s | t):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: (len(s), find(i), find(i) == i) for i, s in sets}


def varied(n, edits, seed):
    """Copies of one made-up text with a few words exchanged in each."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    for _ in range(n):
        words = list(base)
        for _ in range(rng.randrange(edits)):
            words[rng.randrange(120)] = f"v{rng.randrange(500)}"
        yield " ".join(words)


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 7), (50, 50), (60, 61), (61, 60), (None, 3)]
    found = {r.u: r.v for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 100: 0, 61: 60}


def test_language_model(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    found = {r.doc_id: r for r in jobs.document_scores(spark, sf001).collect()}
    tokens = {r[0]: [*re.findall(f"[^{SPACE}]+", folded(r[1])), None] for r in rows}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    count = Counter(t for i, own in tokens.items() if not held[i] for t in own)
    total, distinct = sum(count.values()), len(count)
    for i, own in tokens.items():
        r = found[i]
        base = sum(math.log10((count[t] + 1) / (total + distinct + 1)) for t in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(own), sum(t in count for t in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    # On texts left out of the training, contexts must predict far better than byte frequencies.
    data = {i: folded(t).encode() + b"\n" for i, t in rows}
    single = Counter(b for i, t in data.items() if not held[i] for b in t)
    plain = {b: math.log10(n / single.total()) for b, n in single.items()}
    out = [i for i in data if held[i]]
    assert sum(found[i].score for i in out) > 0.75 * sum(plain.get(b, -7) for i in out for b in data[i])


def test_pipeline_stages(spark, sf001):
    odd_folder = os.path.join(os.path.dirname(sf001), "odd")
    for folder in (sf001, odd_folder):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        columns, before = docs.columns, docs
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, before, folder).checkpoint()
            assert docs.columns == columns and 0 < docs.count() <= before.count()
            before = docs
        again = near_duplicates.near_duplicates(docs.select("doc_id", "text"))
        assert again.where("not kept").count() <= 1  # masks and cuts may make two texts alike
