"""Document fingerprints that tell which paragraphs two versions do not share.

Each paragraph's digest is added to three of a fixed number of cells (an invertible Bloom lookup table).
What two versions share cancels out when their cells are subtracted. A cell left with a single digest
gives it away; taking it out of its other cells frees further ones, until all differences
are recovered. Too many differences for the cells leave a rest, and larger tables are tried.

Everything is an expression of Spark SQL over one row. Tables hold only cells in use, so even a very large one costs
time and memory in proportion to the paragraphs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrays import let

#: A paragraph is a line; a long one is cut at the first end of a sentence after this many characters.
PARAGRAPH_CHARS = 120

#: Cells of a third of a fingerprint; each digest has a cell in every third.
THIRD = 16

#: Larger and larger tables that are tried where the first does not give all differences away.
_RETRIES = 8

#: Steps in which digests are taken out before a larger table is tried.
_STEPS = 24

_CELLS = "array<struct<cell:bigint,n:int,digest:bigint,proof:bigint>>"
_FOUND = "array<struct<n:int,digest:bigint>>"


def digests(text: Column) -> Column:
    """The digests of a text's different paragraphs; none for NULL, an empty text or blank lines."""
    pattern = rf"[^\n]{{{PARAGRAPH_CHARS},}}?[.!?](?=\s)|[^\n]+"
    return F.array_distinct(F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0)), lambda p: F.xxhash64(p)))


def _proof(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(-1))


def _entries(digest: Column, n: Column, third: Column) -> Column:
    """What ``n`` times a digest adds to its three cells."""
    return F.array(*[
        F.struct(
            (F.pmod(F.xxhash64(digest, F.lit(i)), third) * 3 + i).alias("cell"), n.cast("int").alias("n"),
            digest.alias("digest"), _proof(digest).alias("proof"))
        for i in range(3)])


def _summed(entries: Column) -> Column:
    """One entry per cell; cells in which nothing is left disappear."""

    def total(s: Column, start: Column, size: Column) -> Column:
        first = F.get(s, start)
        return F.when(size == 1, first).otherwise(F.aggregate(F.slice(s, start + 2, size - 1), first, lambda a, b: F.struct(
            a["cell"].alias("cell"), (a["n"] + b["n"]).alias("n"),
            a["digest"].bitwiseXOR(b["digest"]).alias("digest"), a["proof"].bitwiseXOR(b["proof"]).alias("proof"))))

    def by_cell(s: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda i: (i == 0) | (F.get(s, i)["cell"] != F.get(s, i - 1)["cell"]))
        return let(starts, lambda at: F.transform(
            at, lambda a, i: total(s, a, F.coalesce(F.get(at, i + 1), F.size(s)) - a)))

    sums = let(F.sort_array(entries), lambda s: F.when(F.size(s) > 0, by_cell(s)).otherwise(F.array().cast(_CELLS)))
    return F.filter(sums, lambda c: (c["n"] != 0) | (c["digest"] != 0) | (c["proof"] != 0))


def _table(own: Column, third: Column, n: int = 1) -> Column:
    return F.flatten(F.transform(own, lambda d: _entries(d, F.lit(n), third)))


def fingerprint(own: Column) -> Column:
    """The cells in use of a text with the given digests, as text; empty without paragraphs."""
    return F.array_join(F.transform(_summed(_table(own, F.lit(THIRD))), lambda c: F.concat_ws(
        ":", c["cell"], c["n"], F.hex(c["digest"]), F.hex(c["proof"]))), ",")


def _recovered(cells: Column, third: Column) -> Column:
    """All digests in the cells, with 1 or -1 for the side they are on; NULL if some cannot be told apart."""

    def left(state: Column) -> Column:
        """What is still in the first third of the cells, as one number; 0 if all has been found."""
        inside = F.filter(state["cells"], lambda c: c["cell"] % 3 == 0)
        return F.aggregate(inside, F.lit(0).cast("long"), lambda x, c: x.bitwiseXOR(c["proof"]))

    def step(state: Column, _: Column) -> Column:
        alone = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (_proof(c["digest"]) == c["proof"]))
        # Whole numbers, not pairs: only those are told apart in one pass.
        found = F.concat(*[F.transform(
            F.array_distinct(F.transform(F.filter(alone, lambda c: c["n"] == n), lambda c: c["digest"])),
            lambda d: F.struct(F.lit(n).alias("n"), d.alias("digest"))) for n in (1, -1)])

        def taken(more: Column) -> Column:
            rest = F.aggregate(more, left(state), lambda x, f: x.bitwiseXOR(_proof(f["digest"])))
            out = F.flatten(F.transform(more, lambda f: _entries(f["digest"], -f["n"], third)))
            # Usually that was all, and there is no need to take each digest out of its cells.
            cells = F.when(rest == 0, F.array().cast(_CELLS)).otherwise(_summed(F.concat(state["cells"], out)))
            return F.struct(cells.alias("cells"), F.concat(state["found"], more).alias("found"))

        return F.when(F.size(state["cells"]) == 0, state).otherwise(
            let(found, lambda more: F.when(F.size(more) == 0, state).otherwise(taken(more))))

    start = F.struct(cells.alias("cells"), F.array().cast(_FOUND).alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_STEPS)), start, step, lambda s: F.when(F.size(s["cells"]) == 0, s["found"]))


def differences(a: Column, b: Column) -> Column:
    """The digests that only one side has: an array of (``n``, ``digest``), n = 1 if it is ``a`` and -1 if ``b``."""

    def attempt(third: Column) -> Column:
        return _recovered(_summed(F.concat(_table(a, third), _table(b, third, -1))), third)

    # Cells that are not in use cost nothing, so there are plenty from the start.
    first = (F.size(a) + F.size(b) + 1).cast("long") * 4
    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(_RETRIES)), lambda i: first * F.pow(F.lit(8), i).cast("long")), F.lit(None).cast(_FOUND),
                       lambda done, third: F.coalesce(done, attempt(third)))


def likeness(a: Column, b: Column) -> Column:
    """Share of the paragraphs of both texts that both have, 0 to 1; 1 for two texts without any."""
    both = F.size(a) + F.size(b)
    return let(F.size(differences(a, b)), lambda d: F.when(both == 0, 1.0).otherwise((both - d) / (both + d)))


def compared(texts: DataFrame, text_col: str, others: Mapping[str, str]) -> DataFrame:
    """``texts`` with the ``fingerprint`` of a text column and, for each other column of texts (name -> column),
    ``fingerprint_<name>`` and ``likeness_<name>`` to the first.

    NULL counts as empty. Order and repetitions of paragraphs make no difference, so equal texts have equal fingerprints, but
    not only they. A long text takes as many steps more as it has paragraphs more. Rows are independent of each other; existing columns named
    like new ones are replaced.
    """
    columns = {"": text_col, **{f"_{name}": c for name, c in others.items()}}
    # A column of its own for each: computed once, though used several times.
    own = texts.select(F.struct("*").alias("row"), *[digests(F.col(c)).alias(f"digests{name}") for name, c in columns.items()])
    new = {f"fingerprint{name}": fingerprint(F.col(f"digests{name}")) for name in columns}
    new |= {f"likeness_{name}": likeness(F.col("digests"), F.col(f"digests_{name}")) for name in others}
    return own.select(*[F.col("row")[c].alias(c) for c in texts.columns if c not in new], *[c.alias(name) for name, c in new.items()])
