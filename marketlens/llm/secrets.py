"""Find credentials in texts with one automaton for all rules.

The rules are compiled into a single deterministic automaton: subset
construction over their joint NFA, then minimisation, giving one array of
transitions over byte classes. A text is read once, byte by byte, in
many lanes side by side. Where the automaton accepts, the rule's own pattern gives the exact spans.
"""

from __future__ import annotations

import re
from functools import lru_cache
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.text import joined, mapped

#: (kind, pattern, shortest length of its group, or of the match if it has none, and how often
#: its last character set must match before the automaton reports a candidate).
#: The first three are plain formats of passwords, cloud access keys and hex keys;
#: the rest are the published prefixes of tokens that some services issue.
RULES = (
    ("assign", rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 1),
    ("access", rb"AKIA[A-Z0-9]+", 20, 1),
    ("hex", rb"[0-9a-f]+", 24, 12),
    ("github", rb"gh[opsu]_[A-Za-z0-9]+", 40, 1),
    ("slack", rb"xox[abprs]-[A-Za-z0-9-]+", 24, 1),
    ("key_block", rb"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0),
)

BASE_KINDS = ("assign", "access", "hex")


class _Nfa:
    """States with byte-set edges and free edges, built from parsed patterns."""

    def __init__(self):
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.free.append([])
        return len(self.free) - 1

    def add(self, at: int, parsed, fold: bool) -> int:
        """Append a parsed pattern behind state ``at``; returns the state after it."""
        for what, arg in parsed:
            if what in (op.LITERAL, op.IN):
                chars = self._chars([(what, arg)] if what is op.LITERAL else arg)
                if fold:
                    chars |= {ord(f(chr(c))) for c in chars if c < 128 for f in (str.lower, str.upper)}
                after = self.state()
                self.edges[at].append((frozenset(chars), after))
                at = after
            elif what is op.SUBPATTERN:
                at = self.add(at, arg[3], fold or bool(arg[1] & re.IGNORECASE))
            elif what is op.BRANCH:
                after = self.state()
                for way in arg[1]:
                    self.free[self.add(at, way, fold)].append(after)
                at = after
            elif what is op.MAX_REPEAT:
                low, high, inner = arg
                for _ in range(low):
                    at = self.add(at, inner, fold)
                if high is op.MAXREPEAT:
                    loop = self.state()
                    self.free[at].append(loop)
                    self.free[self.add(loop, inner, fold)].append(loop)
                    at = loop
                else:
                    after = self.state()
                    for _ in range(high - low):
                        self.free[at].append(after)
                        at = self.add(at, inner, fold)
                    self.free[at].append(after)
                    at = after
            else:
                raise ValueError(f"patterns cannot use {what}")
        return at

    @staticmethod
    def _chars(items) -> set[int]:
        found: set[int] = set()
        for what, arg in items:
            if what not in (op.LITERAL, op.RANGE):
                raise ValueError(f"character sets cannot use {what}")
            found |= {arg} if what is op.LITERAL else set(range(arg[0], arg[1] + 1))
        return found

    def closed(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


class Automaton:
    """``step[state * n_classes + class]`` is the next state times ``n_classes``; state 0 is the start."""

    def __init__(self, rules=RULES):
        self.rules = [(kind, re.compile(pattern), least) for kind, pattern, least, _ in rules]
        nfa = _Nfa()
        start, ends = nfa.state(), {}
        for k, (_, pattern, _, repeats) in enumerate(rules):
            if repeats:
                head, _, tail = pattern.rpartition(b"+")
                pattern = head + b"{%d}" % repeats + tail
            ends[nfa.add(start, _parser.parse(pattern), False)] = 1 << k
        sets = list({chars for edges in nfa.edges for chars, _ in edges})
        _, self.classes = np.unique(np.array([[b in s for s in sets] for b in range(256)]), axis=0, return_inverse=True)
        self.classes = self.classes.reshape(-1).astype(np.int32)
        sample = [int(np.flatnonzero(self.classes == c)[0]) for c in range(self.classes.max() + 1)]
        # Subset construction; the start is always among the states, so a match may begin anywhere.
        first = nfa.closed([start])
        number, todo, table, accept = {first: 0}, [first], [], []
        for states in todo:
            accept.append(sum({ends[s] for s in states if s in ends}))
            row = []
            for byte in sample:
                follow = nfa.closed([t for s in states for chars, t in nfa.edges[s] if byte in chars] + [start])
                if follow not in number:
                    number[follow] = len(number)
                    todo.append(follow)
                row.append(number[follow])
            table.append(row)
        step, accept = np.array(table), np.array(accept)
        # Minimisation: split groups of states until equal ones lead to equal groups.
        group, n = np.unique(accept, return_inverse=True)[1].reshape(-1), 0
        while group.max() + 1 > n:
            n = group.max() + 1
            group = np.unique(np.column_stack([group, group[step]]), axis=0, return_inverse=True)[1].reshape(-1)
        # Number the groups so that the start is 0 and all accepting ones come last.
        one = np.unique(group, return_index=True)[1]
        rank = np.argsort(np.argsort(np.where(one == one[group[0]], -1, accept[one] > 0), kind="stable"), kind="stable")
        order = np.argsort(rank)
        self.accept = accept[one][order]
        self.width = len(sample)
        self.step = (rank[group[step[one]]][order] * self.width).astype(np.int32).reshape(-1)
        self.accepting = int(np.argmax(self.accept > 0)) * self.width
        resets = (self.step.reshape(-1, self.width) == 0).all(0)
        self.resets = resets[self.classes]
        self.steps = self.step.tolist()

    def accepted(self, data: np.ndarray, lane: int = 1024) -> tuple[np.ndarray, np.ndarray]:
        """Positions where the automaton accepts, and their state.

        Lanes begin behind bytes that lead every state to the start, so each knows its state.
        """
        resets = np.flatnonzero(self.resets[data]) + 1
        near = np.searchsorted(resets, np.arange(lane, len(data), lane))
        start = np.unique(np.concatenate(([0], resets[near[near < len(resets)]])))
        start = start[start < len(data)]
        size = np.diff(np.append(start, len(data)))
        order = np.argsort(-size)
        start, size = start[order], size[order]
        active = np.searchsorted(-size, -np.arange(size.max(initial=0)), "left")
        classes, state, at, found = self.classes[data], np.zeros(len(start), np.int32), [], []
        done = int(np.argmax(active < 16)) if len(active) and active[-1] < 16 else len(active)
        for i, k in enumerate(active[:done].tolist()):
            state[:k] = now = self.step[state[:k] + classes[start[:k] + i]]
            if now.max() >= self.accepting:
                hit = np.flatnonzero(now >= self.accepting)
                at.append(start[hit] + i)
                found.append(now[hit])
        for k in range(int(active[done]) if done < len(active) else 0):  # few long lanes are left
            s, steps = int(state[k]), self.steps
            begin = int(start[k]) + done
            for i, c in enumerate(classes[begin : int(start[k] + size[k])].tolist(), begin):
                s = steps[s + c]
                if s >= self.accepting:
                    at.append([i])
                    found.append([s])
        if not at:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate(at), np.concatenate(found) // self.width

    def spans(self, data: np.ndarray) -> list[tuple[int, int, int]]:
        """(start, rule, end) of every match, in bytes, by start."""
        at, state = self.accepted(data)
        resets = np.flatnonzero(self.resets[data])
        # No match reaches over a reset, so the stretch between two of them can be checked by itself.
        region = np.searchsorted(resets, at)
        edges = np.concatenate(([0], resets + 1, [len(data)]))
        wanted: dict[int, int] = {}
        for r, bits in zip(region.tolist(), self.accept[state].tolist()):
            wanted[r] = wanted.get(r, 0) | bits
        found = []
        for r, bits in wanted.items():
            begin = int(edges[r])
            text = data[begin : int(edges[r + 1])].tobytes()
            for k, (_, pattern, least) in enumerate(self.rules):
                if bits >> k & 1:
                    for m in pattern.finditer(text):
                        if len(m[m.lastindex or 0]) >= least:
                            found.append((begin + m.start(), k, begin + m.end()))
        return sorted(found)


@lru_cache(2)
def _automaton(rules) -> Automaton:
    return Automaton(rules)


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules=RULES) -> DataFrame:
    """One row per document with ``secrets``: an array of (kind, start, end) by start.

    Positions count characters, the end is exclusive. Matches of one kind do
    not overlap. NULL text has none; NULL and repeated ids are passed on; other columns are dropped.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = joined(batch["text"])
        chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        for start, rule, end in _automaton(rules).spans(data):
            i = int(np.searchsorted(offsets, start, "right")) - 1
            base = chars[offsets[i]]
            found[i].append({"kind": rules[rule][0], "start": int(chars[start] - base), "end": int(chars[end] - base)})
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.RecordBatch.from_arrays([batch["id"], pa.array(found, kind)], ["id", "secrets"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(mapped(work), f"id {kind}, secrets array<struct<kind: string, start: bigint, end: bigint>>").withColumnRenamed("id", id_col)
