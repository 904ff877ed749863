"""Secrets, personal data, repetition and contamination against plain Python."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from marketlens.llm import decontamination, personal_data, quality

SPACE = "\x20\x09-\x0D"


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def digest(spans, kinds):
    spans.sort(key=lambda s: (s[1], kinds.index(s[0])))
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def plain_secrets(text):
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text, found = text or "", []
    found += [("assign", m.start(), m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    kinds = ["assign", "access", "hex"]
    return (*(sum(s[0] == k for s in found) for k in kinds), digest(found, kinds))


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain_personal(text):
    text, found, kinds = text or "", [], ["email", "ip", "card", "phone"]

    def add(kind, pattern, good):
        for m in re.finditer(pattern, text):
            if good(m[0], re.sub("[^0-9]", "", m[0])):
                found.append((kind, m.start(), m.end()))

    add("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True)
    add("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(int(x) <= 255 for x in s.split(".")))
    add("card", r"[0-9]([\x20-]?[0-9])+", lambda s, d: 12 <= len(d) <= 19 and luhn(d))
    add("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 9 <= len(d) <= 15)
    return (*(sum(s[0] == k for s in found) for k in kinds), digest(found, kinds))


def plain_quality(text):
    text = text or ""
    words = re.findall(f"[^{SPACE}]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)} if len(words) < 3000 else set(range(len(words)))
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(f"[^{SPACE}]", line):
            again += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), again, len(inside),
            len(words) < 10 or 100 * len(inside) > 20 * len(words))


def plain_contamination(text, items):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded(text))
    hit, found = set(), set()
    for item, body in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded(body))
        n = min(13, len(own))
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(words) - n + 1) if n else ():
            if tuple(words[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item))
    return (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
            bool(hit) and 20 * len(hit) >= len(words))


def test_personal_data_of_each_kind_alone(spark):
    # Addresses and numbers are made up for the test; the marks \u0001 and \u0002 may stand in any text.
    texts = {"email": "\u0001a@b.co\u0001", "ip": "v 1.2.3.4", "card": "4111-1111 11111111", "phone": "+1(2)3.4-5 6789",
             "address": "joe at) mail, joe (at) mail (dot) org", "number": "12 34 (5)6-7"}
    rows = [*texts.items(), ("none", "@ + 1 at 2 [at home] 123456\u0001"), ("empty", ""), ("null", None)]
    docs = spark.createDataFrame(rows, "doc_id string, text string").withColumn("text", F.coalesce("text", F.lit("")))
    found = personal_data._candidates(docs).select("doc_id", F.transform(F.concat("base", "others"), lambda s: s["kind_no"]))
    assert {r[0]: r[1][:1] for r in found.collect()} == {
        k: [personal_data.KINDS.index(k)] if k in texts else [] for k, _ in rows}


def test_loosely_written_personal_data(spark):
    # Numbers and addresses are made up for the test. Half of them are written loosely; the keys are no personal data.
    rows, loose = [], {}
    for i in range(900):
        phone, name = f"({200 + i * 7 % 700}) 555-{1000 + i * 37 % 9000}", f"person{i}"
        exact = i % 2
        contact = [f"+1 {phone}", f"{name}@example.org"] if exact else [phone, f"{name} [at] example [dot] org"]
        rows.append((i, f"Write to {contact[1]} or call {contact[0]} about key {10**15 + i * 7919 * 10**9 + i} today"))
        if not exact:
            loose[i] = [(rows[-1][1].index(c), rows[-1][1].index(c) + len(c)) for c in reversed(contact)]
    found = personal_data.personal_spans(spark.createDataFrame(rows, "doc_id int, text string"))
    added = {r.doc_id: [(s.start, s.end) for s in r.spans if s not in r.base_spans] for r in found.collect()}
    assert sum(s in added[i] for i, own in loose.items() for s in own) >= 0.95 * 2 * len(loose)
    assert sum(map(len, added.values())) <= 2 * len(loose)


def test_training_sample_holds_copies_once(spark):
    # The phone numbers are made up for the test; each has two loose forms.
    copies = spark.range(36_000).selectExpr("concat('call +1 200 ', if(id % 3 = 0, 5550000, 1000000 + id)) text")
    for salt in range(3):
        rows = personal_data.training_spans(copies.selectExpr(f"concat(text, ' {salt}x') text"))
        assert rows.groupBy("label").agg(F.sum("n")).collect() == [(1.0, 2 * 24_001)]


def test_selector_learns_from_every_span(spark, monkeypatch):
    # The phone numbers and part numbers are made up for the test.
    docs = spark.range(400).selectExpr("concat('call +1 200 ', 1000000 + id, ' or order part ', 70000000 + 37 * id, '-', id % 7) text")
    learnt = []

    class Noted(personal_data.GBTClassifier):
        def fit(self, rows):
            learnt.append(rows.groupBy().sum("n").first()[0])
            return super().fit(rows)

    monkeypatch.setattr(personal_data, "GBTClassifier", Noted)
    model, thresholds = personal_data.fit_selector(docs)
    rows = personal_data.training_spans(docs)
    assert learnt == [rows.groupBy().sum("n").first()[0]] == [3 * 400]
    found = rows.where("label = 1").withColumn("found", personal_data._score(model, F.col("f")) >= thresholds[personal_data.KINDS.index("number")])
    assert found.where("found").groupBy().sum("n").first()[0] >= personal_data.RECALL * 2 * 400


def test_masking(spark):
    rows = spark.createDataFrame([(1, "write to joe@example.com 🙂 or 10.0.0.1, thanks"), (2, None)], "doc_id int, text string")
    found = personal_data.personal_spans(rows, selector=None)
    out = {r[0]: r[1] for r in found.select("doc_id", personal_data.masked("text", "spans")).collect()}
    assert out == {1: "write to [EMAIL] 🙂 or [IP], thanks", 2: ""}


def test_repeated_passage_that_the_base_rule_passes(spark):
    # Made-up words: a passage of 12 stands three times among 200.
    passage, other = [f"passage{i:03}" for i in range(12)], [f"another{i:03}" for i in range(164)]
    text = " ".join(passage + other[:80] + passage + other[80:] + passage)
    row = quality.quality_verdicts(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert (row.n_words, row.n_repeat_words, row.base_failed, row.kept) == (200, 36, False, False)


def test_ngram_limits_keep_good_documents(spark, sf001):
    good = spark.read.parquet(f"{sf001}/labels.parquet").where("quality = 1").select("doc_id")
    docs = spark.read.parquet(f"{sf001}/documents.parquet").join(good, "doc_id")
    assert quality.quality_verdicts(docs).where("kept").count() == quality.quality_verdicts(docs, ngram_limits={}).where("kept").count() > 0


def test_automata_are_built_in_tasks(spark, monkeypatch):
    def here(*_):
        raise AssertionError("built on the driver")

    monkeypatch.setattr(decontamination.SuffixAutomaton, "_extend", here)  # tasks import the class anew
    items = spark.range(100, numPartitions=7).selectExpr("id item_id", "concat_ws(' ', transform(sequence(1, 20), i -> concat('w', id, 'x', i))) text")
    assert len(decontamination.build_automata(items, "item_id", "text", 13, block_words=500)) == 4
    docs = items.selectExpr("item_id doc_id", "concat('before ', text, ' after') text")
    found = decontamination.contamination(docs, items, block_words=500)
    assert found.where("n_hit = 20 and n_items = 1").count() == 100


def test_personal_data_in_a_long_text(spark):
    """Steps beyond proportion to the matches would not end here. The numbers are made up."""
    part, times = "call +44 (0)20 7946-0958 or mail a.b@example.org, ☎ ", 30_000
    found = personal_data.personal_spans(spark.createDataFrame([(1, part * times)], "doc_id int, text string"), selector=None)
    spans, clean = found.select("spans", personal_data.masked("text", "spans")).first()
    one = [(5, 24, 3), (33, 48, 0)]
    assert [(s["start"], s["end"], s["kind_no"]) for s in spans] == [(len(part) * i + a, len(part) * i + b, k) for i in range(times) for a, b, k in one]
    assert clean == "call [PHONE] or mail [EMAIL], ☎ " * times
