"""Token counts, packing, token files and web archives against the libraries and exact round trips."""

import base64
import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np

from marketlens.llm import jobs, packing, token_counts, token_store, warc


def library_ids(path, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [2]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def check_packing(rows, ids_of, capacity=1024):
    """Pieces cover each document, match its ids and fill sequences without holes; returns (sequences, tokens)."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, own in pieces.items():
        ids, at = ids_of[doc], 0
        for k, r in enumerate(sorted(own, key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, at) and r.ids_crc32 == crc(ids[at : at + r.length])
            assert len(own) == 1 or k == 0 or r.length == capacity
            at += r.length
        assert at == len(ids) and len(own) == -(-len(ids) // capacity)
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences), sum(map(len, ids_of.values()))


def test_packing_of_many_sizes(spark):
    sizes = [(i, int(s)) for i, s in enumerate(np.random.default_rng(5).integers(1, 101, 3000))] + [(None, None), (1, 0), (2, 100)]
    items = spark.createDataFrame(sizes, "name int, n int")
    rows = packing.pack(items, "n", 100).collect()
    assert len(rows) == len(sizes) and sum(r.sequence_id is None for r in rows) == 2
    room = defaultdict(list)
    for r in rows:
        if r.sequence_id is not None:
            room[r.sequence_id].append((r.offset, r.n))
    for own in room.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 100
    assert len(room) <= 1.04 * sum(n or 0 for _, n in sizes) / 100
    assert packing.pack(items.where("false"), "n", 100).count() == 0


def test_packing_of_many_items_of_two_sizes(spark):
    items = spark.range(400_000, numPartitions=8).selectExpr("if(id % 2 = 0, 400, 200) n")
    found = packing.pack(items, "n", 1024).groupBy("sequence_id").agg({"n": "sum", "offset": "max"}).toPandas()
    # 400 + 400 + 200 in 100,000 sequences, then five of 200 in each of 20,000.
    assert len(found) == 120_000 and set(found["sum(n)"]) == {1000}


def test_best_fit_equals_item_by_item():
    rng = np.random.default_rng(8)
    for capacity in (7, 50, 333):
        sizes = sorted(rng.integers(1, capacity + 1, 700).tolist() + [capacity // 3] * 90, reverse=True)
        gaps = []
        for s in sizes:
            gap = min((g for g in gaps if g >= s), default=None)
            if gap is not None:
                gaps.remove(gap)
            gaps.append((capacity if gap is None else gap) - s)
        plan, room = packing.best_fit(Counter(sizes), capacity), Counter()
        for item, s in enumerate(sizes):
            at, first, per, offset = plan[np.searchsorted(plan[:, 0], item, "right") - 1].tolist()
            sequence = first + (item - at) // per
            assert room[sequence] == offset + (item - at) % per * s
            room[sequence] += s
        assert sorted(capacity - n for n in room.values()) == sorted(gaps)


def test_variable_length_numbers():
    rng = np.random.default_rng(3)
    for n in (0, 1, 3, 4, 5, 1001):
        numbers = (rng.integers(0, 1 << 32, n, dtype=np.uint64) >> rng.integers(0, 32, n).astype(np.uint64)).astype(np.uint32)
        assert (token_store.unpacked(np.frombuffer(token_store.packed(numbers), np.uint8), n) == numbers).all()


def test_web_archives(spark):
    pages = [(3, "http://a/x y", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b", None), (5, "http://c", ""), (4, "u", "<b>\r\n\r\n</b>"),
             (None, "http://d", "<p>é</p>"), (6, "http://e\nX: y", "z" * 100_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    folder = warc.write_archives(df)
    found = {r.page_id: r for r in warc.read_records(spark, folder).collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        payload, r = (html or "").encode(), found[page]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first = {3: 1, 5: 2}.get(page)
        assert (r.record_type, r.refers_to) == (("revisit", first) if first else ("response", None))
        assert r.payload == (None if first else html or "")
    index = spark.read.parquet(f"{folder}/index").where("page_id = 4")
    assert [r.payload for r in warc.read_records(spark, folder, index).collect()] == ["<b>\r\n\r\n</b>"]
    assert warc.read_records(spark, warc.write_archives(df.where("false"))).count() == 0


def test_archived_pages_refer_to_the_smallest_id(spark, sf001):
    first, rows = {}, spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "html").orderBy("page_id").collect()
    found = {r.page_id: r for r in jobs.archived_pages(spark, sf001).collect()}
    for page, html in rows:
        own = first.setdefault(html or "", page)
        assert (found[page].record_type, found[page].refers_to) == (("response", None) if own == page else ("revisit", own))
