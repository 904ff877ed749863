"""Find and mask personal data with DataFrame functions only.

Generators propose spans: exact formats of e-mail and IP addresses, payment
cards and international phone numbers, and, with high recall, every other
group of digits and obscured address. Boosted trees score those others by format and context.
They learn from exact spans rewritten the way people write them loosely: phone numbers without
the + or the country, addresses with the @ spelt out. A threshold for each kind,
low enough for most rewritten spans of all texts, selects among the others.
"""

from __future__ import annotations

from math import isqrt

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrays import blocks, count_below, let, running, stretch

#: Kinds of exact spans, in the order in which spans with equal starts are listed.
BASE_KINDS = ("email", "ip", "card", "phone")

#: Kinds that only the model selects.
EXTRA_KINDS = ("address", "number")

KINDS = BASE_KINDS + EXTRA_KINDS

#: Java patterns by kind. Possessive repeats keep them linear on any text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?=[0-9](?:[ -]?[0-9]){11})[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "address": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)++",
    "number": r"(?<![0-9])[(]?(?=[0-9](?:[ ().-]{0,2}[0-9]){6})[0-9]++(?:[ ().-]{1,2}[0-9]++)*+",
}

#: What a text must contain to match at all; cheaper to test than the pattern.
HINTS = {
    "email": r"@",
    "ip": r"[0-9]\.[0-9]++\.[0-9]",
    "card": r"[0-9](?:[ -]?[0-9]){11}",
    "phone": r"\+[0-9]",
    "address": r"at[\])]",
    "number": r"[0-9](?:[ ().-]{0,2}[0-9]){6}",
}

#: Share of all rewritten spans that the threshold of their kind must find.
RECALL = 0.95

_SPAN = "array<struct<start: int, kind_no: int, end: int, value: string, before: string, after: string>>"


def _hinted(text: Column) -> Column:
    """Whether a text has the hint of any kind. Most have none, so this looks for fixed characters first and for digits once."""
    digits = r"[0-9](?:\.[0-9]++\.[0-9]|(?:[ ().-]{0,2}[0-9]){6})"  # of IP addresses and numbers, among them cards
    phone = text.contains("+") & text.rlike(HINTS["phone"])
    return text.contains("@") | text.contains("at]") | text.contains("at)") | phone | text.rlike(digits)


def _matches(text: Column, kind: str) -> Column:
    """The matches of one kind as an array of spans, positions in characters."""
    # A match gets marks around it; between two marks, every second part is a match.
    marked = F.split(F.regexp_replace(text, PATTERNS[kind], "\u0001$0\u0001"), "\u0001", -1)
    number = F.lit(KINDS.index(kind))

    def spans(parts: Column, ends: Column) -> Column:
        return F.transform(F.filter(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: i % 2 == 1), lambda i: F.struct(
            F.get(ends, i - 1).alias("start"), number.alias("kind_no"), F.get(ends, i).alias("end"), F.get(parts, i).alias("value"),
            F.right(F.get(parts, i - 1), F.lit(24)).alias("before"), F.lit("").alias("after")))

    found = let(marked, lambda parts: let(
        running(F.transform(parts, F.length), lambda x, y: x + y), lambda ends: spans(parts, ends)))
    return F.when(text.rlike(HINTS[kind]), found).otherwise(F.array().cast(_SPAN))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """The check sum of card numbers: from the right, every second digit counts double, less 9 if over 9."""
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, n - i, F.lit(1)).cast("int")
        double = digit * 2
        return total + F.when(i % 2 == 0, digit).otherwise(double - F.when(double > 9, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), add) % 10 == 0


def _exact(span: Column) -> Column:
    """Whether a match of a base kind passes the checks of its format."""
    value, digits = span["value"], _digits(span["value"])
    small = F.forall(F.split(value, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3)
    n = F.length(digits)
    return (
        F.when(span["kind_no"] == 0, True)
        .when(span["kind_no"] == 1, F.when(small, F.forall(F.split(value, r"\."), lambda p: F.right(p, F.lit(9)).cast("int") <= 255)).otherwise(False))
        .when(span["kind_no"] == 2, F.when(n.between(12, 19), _luhn(digits)).otherwise(False))
        .when(span["kind_no"] == 3, n.between(9, 15))
        .otherwise(False))


def _features(span: Column) -> list[Column]:
    """Format and context, without what the exact formats are told apart by (a leading +, the check sum)."""
    value, before = span["value"], F.lower(span["before"])
    groups = F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0))
    return [c.cast("double") for c in (
        F.length(_digits(value)), F.size(groups), F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)),
        F.coalesce(F.length(F.try_element_at(groups, F.lit(-1))), F.lit(0)),
        F.length(F.regexp_replace(value, "[^A-Za-z]", "")), F.length(F.regexp_replace(value, "[^.]", "")),
        F.length(F.regexp_replace(value, "[^-]", "")), value.contains("("), F.length(F.regexp_replace(value, "[^ ]", "")),
        before.rlike(r"(?:tel|phone|call|fax|mobile|card|visa|mail|contact|ssn|iban)[^a-z]*$"), before.rlike(r"[^ \n]$"),
    )]


def _rewritten(span: Column) -> Column:
    """An exact phone number or e-mail address as spans of the extra kind that its loose forms belong to."""
    value = span["value"]
    host = F.substring_index(value, "@", -1)
    address = F.concat(F.substring_index(value, "@", 1), F.lit(" [at] "))
    forms = F.when(span["kind_no"] == KINDS.index("email"), F.array(
        F.concat(address, host), F.concat(address, F.replace(host, F.lit("."), F.lit(" [dot] "))),
    )).when(span["kind_no"] == KINDS.index("phone"), F.array(
        F.substring(value, 2, 1 << 30), F.regexp_replace(value, r"^\+[0-9]+[ .-]+", ""),
    )).otherwise(F.array().cast("array<string>"))
    kind = F.when(span["kind_no"] == KINDS.index("email"), KINDS.index("address")).otherwise(KINDS.index("number"))
    # A number without a separate country keeps its + in the second form; one too short is never proposed.
    forms = F.filter(forms, lambda v: ~v.startswith("+") & ((kind == KINDS.index("address")) | (F.length(_digits(v)) >= 7)))
    return F.transform(forms, lambda v: span.withField("value", v).withField("kind_no", kind))


def _score(model, features: Column) -> Column:
    """The trees of a fitted model as one column expression over an array of features."""

    def walk(node) -> Column:
        if node.getClass().getSimpleName() == "LeafNode":
            return F.lit(float(node.prediction()))
        split = node.split()
        return F.when(features[split.featureIndex()] <= split.threshold(), walk(node.leftChild())).otherwise(walk(node.rightChild()))

    total = F.lit(0.0)
    for weight, tree in zip(model.treeWeights, model.trees):
        total = total + walk(tree._call_java("rootNode")) * weight
    return total


def _candidates(docs: DataFrame, kinds=KINDS) -> DataFrame:
    """``docs`` (with a ``text`` that is never NULL) plus ``base`` and ``others``: exact spans, and the rest."""
    # The mark must not occur in the text; no pattern matches either character.
    clean = docs.withColumn("_text", F.replace("text", F.lit("\u0001"), F.lit("\u0002")))
    spans = F.flatten(F.array(*(_matches(F.col("_text"), k) for k in kinds)))
    found = clean.withColumn("_spans", F.when(_hinted(F.col("_text")), spans).otherwise(F.array().cast(_SPAN)))
    found = found.withColumn("base", F.filter("_spans", _exact))

    def apart(proposed: Column, exact: Column) -> Column:
        """What overlaps no exact span: of those that start before its end, none reaches beyond its start."""
        reach = running(F.transform(exact, lambda b: b["end"]), F.greatest)
        return let(F.transform(exact, lambda b: b["start"]), lambda starts: let(reach, lambda ends: F.filter(
            proposed, lambda s: F.coalesce(F.get(ends, count_below(starts, s["end"]) - 1) <= s["start"], F.lit(True)))))

    proposed = F.filter("_spans", lambda s: s["kind_no"] >= len(BASE_KINDS))
    return found.withColumn("others", F.when(F.size(proposed) > 0, let(F.sort_array("base"), lambda exact: apart(proposed, exact))).otherwise(
        proposed)).drop("_text", "_spans")


def training_spans(docs: DataFrame) -> DataFrame:
    """What the trees learn from: the spans of all texts, each text once however many copies it has.

    Rewritten exact spans have ``label`` 1, proposed ones 0. Equal spans are one row that stands for ``n``.
    """
    learnt = lambda span, label: F.struct(
        F.lit(label).alias("label"), span["kind_no"].alias("kind_no"), F.array(*_features(span)).alias("f"))
    spans = F.concat(
        F.flatten(F.transform("base", lambda b: F.transform(_rewritten(b), lambda s: learnt(s, 1.0)))),
        F.transform("others", lambda s: learnt(s, 0.0)))
    # Texts are left out by their hints, not by the spans found: to filter by those, Spark searches every text several times.
    texts = _candidates(docs.select("text").where(_hinted(F.col("text")))).select(F.xxhash64("text").alias("_key"), spans.alias("_spans"))
    rows = texts.dropDuplicates(["_key"]).select(F.inline("_spans"))
    return rows.groupBy("label", "kind_no", "f").agg(F.count(F.lit(1)).cast("double").alias("n"))


def fit_selector(docs: DataFrame, recall: float = RECALL):
    """Fit the trees and a threshold for each extra kind, both on all spans of all different texts.

    Returns (model, thresholds by kind number), or None if the texts lack spans of either sort. Rewritten exact
    spans are the positive rows. The proposed spans are the other class, but no proof against a span:
    some of them are personal data, so the thresholds depend on the positive rows alone. No span is held
    back: the thresholds are to find the given share of these very texts' spans, and a few flat trees cannot learn them by heart.
    """
    rows = training_spans(docs).withColumn("features", array_to_vector("f")).checkpoint()
    labels, n = rows.agg(F.count_distinct("label"), F.count(F.lit(1))).first()
    if labels < 2:
        return None
    # Spark looks for splits in as many rows as the square of the bins, so these are enough for all rows.
    model = GBTClassifier(maxIter=8, maxDepth=3, maxBins=max(32, isqrt(n) + 1), seed=7, cacheNodeIds=False, weightCol="n").fit(rows)
    # Group by score: few values, as the trees have few leaves.
    scores = rows.where("label = 1").select("kind_no", "n", F.round(_score(model, F.col("f")), 6).alias("s")).groupBy(
        "kind_no", "s").agg(F.sum("n").alias("count")).orderBy(F.desc("s")).collect()
    thresholds = {}
    for kind in {r["kind_no"] for r in scores}:
        own = [(r["s"], r["count"]) for r in scores if r["kind_no"] == kind]
        found, need = 0, recall * sum(n for _, n in own)
        for score, n in own:
            if found < need:
                thresholds[kind] = score - 1e-6
            found += n
    return (model, thresholds) if thresholds else None


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", selector="fit") -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans``: arrays of (start, kind_no, end), sorted.

    ``spans`` holds the exact spans and those that the selector adds; ``kind_no`` counts in
    ``KINDS``; positions count characters, the end is exclusive. NULL text has
    none. ``selector`` comes from ``fit_selector``; by default it is fitted on ``docs``.
    """
    docs = docs.withColumn("text", F.coalesce(text_col, F.lit("")))
    if selector == "fit":
        selector = fit_selector(docs)
    found = _candidates(docs)
    short = lambda s: F.struct(s["start"].alias("start"), s["kind_no"].alias("kind_no"), s["end"].alias("end"))
    base = F.sort_array(F.transform("base", short))
    if selector is None:
        return found.withColumns({"base_spans": base, "spans": base}).drop("base", "others")
    model, thresholds = selector
    enough = lambda x: F.exists(F.array(*(
        F.struct(F.lit(k).alias("kind_no"), F.lit(t).alias("least")) for k, t in sorted(thresholds.items()))),
        lambda t: (x["span"]["kind_no"] == t["kind_no"]) & (x["score"] >= t["least"]))
    scored = F.transform("others", lambda s: F.struct(s.alias("span"), F.array(*_features(s)).alias("f")))
    scored = F.transform(scored, lambda x: F.struct(x["span"].alias("span"), _score(model, x["f"]).alias("score")))
    chosen = F.transform(F.filter(scored, enough), lambda x: short(x["span"]))
    return found.withColumns({
        "base_spans": base, "spans": F.sort_array(F.concat(F.transform("base", short), chosen))}).drop("base", "others")


def listed(spans: Column | str) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind_no"]], s["start"], s["end"])), ",")


def masked(text: Column | str, spans: Column | str) -> Column:
    """The text with each span replaced by its kind in square brackets; spans that overlap go together, as the first one's kind."""
    text = F.col(text) if isinstance(text, str) else text
    spans = F.col(spans) if isinstance(spans, str) else spans
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))

    def joined(parts: Column, s: Column, ends: Column) -> Column:
        """What stands before each group of spans, and its kind; then the rest of the text."""
        before = lambda i: F.coalesce(F.get(ends, i - 1), F.lit(0))
        first = F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda i: F.get(s, i)["start"] >= before(i))
        masks = F.transform(first, lambda i: F.concat(stretch(parts, before(i), F.get(s, i)["start"]), names[F.get(s, i)["kind_no"]]))
        return F.concat(F.array_join(masks, ""), F.substring(text, F.element_at(ends, -1) + 1, F.length(text)))

    reach = lambda s: running(F.transform(s, lambda x: x["end"]), F.greatest)
    done = let(blocks(text), lambda parts: let(spans, lambda s: let(reach(s), lambda ends: joined(parts, s, ends))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
