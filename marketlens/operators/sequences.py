"""Sequences of events that many actors go through one after another."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize

#: Events that a task searches at a time.
BLOCK_ROWS = 100_000


def _blocks(batches, gap: int, span: int, size: int):
    """Events sorted by actor and time in pieces of about ``size``: actors counted from 0, items, and places in time.

    Places lie as far apart as the times, but neighbours, also of two actors, at most ``gap + 1``. An actor may go on in the
    next piece, which then begins with their events of the last ``span``: from the second piece on, actor 0 is
    the last one of the piece before.
    """
    parts, old, new = [], 0, 0
    for batch in chain(batches, [None]):
        if batch is not None:
            parts.append(batch)
            new += batch.num_rows
        # At least as many new events as old ones, or most of the work would be done again.
        if new and (batch is None or new >= max(size, old)):
            table = pa.Table.from_batches(parts)
            actor = table["_actor"].combine_chunks().dictionary_encode().indices.to_numpy()
            steps = np.where(np.diff(actor) != 0, gap + 1, np.minimum(np.diff(table["_at"].to_numpy()), gap + 1))
            place = np.concatenate([[0], np.cumsum(steps)])
            yield actor, table["_item"].to_numpy(), place
            rest = table.slice(max(np.searchsorted(place, place[-1] - span), np.searchsorted(actor, actor[-1])))
            parts, old, new = rest.to_batches(), rest.num_rows, 0


def _longer(actor: np.ndarray, item: np.ndarray, place: np.ndarray, gap: int, tree: dict, items: int) -> tuple[np.ndarray, np.ndarray]:
    """Who has gone through which sequence of ``tree`` and one more item: actors and ``number of the sequence * items + item``, each pair once.

    ``tree`` leads from item to item to the number of a sequence.
    """
    after, until = np.searchsorted(place, place, "right"), np.searchsorted(place, place + gap, "right")
    order = np.argsort(item, kind="stable")
    bounds = np.searchsorted(item[order], np.arange(items + 1))
    own = np.unique(actor.astype(np.int64) * items + item, return_inverse=True)[1]
    last = np.zeros(len(item), np.int64)
    who, what = [], []

    def follow(node, ends: np.ndarray) -> None:
        """``ends``: the events with which the sequence that leads to ``node`` can have ended."""
        if not len(ends):
            return
        # The events that come soon enough after one of them, each once.
        start, stop = after[ends], until[ends]
        start[1:] = np.maximum(start[1:], stop[:-1])
        n = np.cumsum(stop - start)
        then = np.arange(n[-1]) + np.repeat(stop - n, stop - start)
        if isinstance(node, dict):
            for i, child in node.items():
                follow(child, then[item[then] == i])
            return
        # Of an actor's events with one item, the one noted last stands for all.
        last[own[then]] = then
        then = then[last[own[then]] == then]
        who.append(actor[then])
        what.append(node * items + item[then])

    for i, child in tree.items():
        follow(child, order[bounds[i]:bounds[i + 1]])
    return np.concatenate([np.zeros(0, np.int64), *who]), np.concatenate([np.zeros(0, np.int64), *what])


def frequent_sequences(events: DataFrame, actor: str, item: str, at: str, gap_seconds: int, least: int, least_share: float) -> DataFrame:
    """Sequences of two or more items that at least ``least`` actors and ``least_share`` of all have gone through:
    ``items``, ``actors`` and ``share``.

    Each event of a sequence is later than the one before, by at most ``gap_seconds``; others may lie between, and an item
    may come again. Sequences grow by one item at a time: if one is frequent, so are its parts, so only frequent ones are
    continued. The events are dealt by actor and sorted once; each length is one pass over them, in pieces
    of bounded size however many events an actor has. The frequent sequences go to every task: with a share given, their
    number depends on the habits of the actors, not on how many there are.
    """
    gap = gap_seconds * 1_000_000
    micros = F.unix_micros(F.col(at).cast("timestamp"))
    rows = materialize(events.select(F.col(actor).alias("_actor"), F.col(item).alias("_item"), micros.alias("_at")).repartition(
        "_actor").sortWithinPartitions("_actor", "_at"))
    total = rows.select("_actor").distinct().count()
    enough = max(least, least_share * total)
    timed = rows.filter("_actor is not null and _at is not null")
    items = [r["_item"] for r in timed.groupBy("_item").agg(F.count_distinct("_actor").alias("n")).filter(F.col("n") >= enough).collect()]

    def counted(often: list[tuple[int, ...]]) -> DataFrame:
        """How many actors have gone through each of these sequences, all of one length, and one more item."""
        tree: dict = {}
        for number, sequence in enumerate(often):
            node = tree
            for i in sequence[:-1]:
                node = node.setdefault(i, {})
            node[sequence[-1]] = number

        def known(batches):
            for batch in batches:
                number = pc.index_in(batch["_item"], pa.array(items, batch["_item"].type))
                yield pa.RecordBatch.from_arrays([batch["_actor"], number, batch["_at"]], ["_actor", "_item", "_at"]).filter(number.is_valid())

        def count(batches):
            seen = np.zeros(0, np.int64)
            for block in _blocks(known(batches), gap, len(often[0]) * gap, BLOCK_ROWS):
                who, what = _longer(*block, gap, tree, len(items))
                # What the last actor of the piece before had gone through is counted.
                new = (who > 0) | ~np.isin(what, seen)
                latest = what[who == block[0][-1]]
                seen = np.union1d(seen, latest) if block[0][-1] == 0 else latest
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(what[new], return_counts=True)], ["longer", "n"])

        return timed.mapInArrow(count, "longer long, n long").groupBy("longer").agg(F.sum("n").alias("n")).filter(F.col("n") >= enough)

    found, often = [], [(i,) for i in range(len(items))]
    while often:
        longer = [((*often[r["longer"] // len(items)], r["longer"] % len(items)), r["n"]) for r in counted(often).collect()]
        found += [([items[i] for i in sequence], n) for sequence, n in longer]
        often = [sequence for sequence, _ in longer]
    kind = rows.schema["_item"].dataType.simpleString()
    return events.sparkSession.createDataFrame(found, f"items array<{kind}>, actors long").withColumn(
        "share", F.try_divide(F.col("actors").cast("double"), F.lit(float(total))))
