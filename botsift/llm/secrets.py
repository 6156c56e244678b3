"""Secrets in texts: all rules in one deterministic automaton over bytes.

The rules' regular expressions are read backwards, joined, and made into one minimal automaton by
subset construction. One pass over a text, from its last byte to its first, tells whether any
rule has a match and where matches can start. Most texts have none and are done. For the others,
the leftmost start of each rule is followed to its longest end by the rule's own automaton.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import getitem

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Rule:
    """``pattern`` knows classes, groups, ``|``, ``?``, ``+``, ``*``, ``{n,}`` and ``\\xNN``.

    A match shorter than ``least`` bytes is dropped, and so is one whose value, after the first
    ``:`` or ``=``, is shorter than ``least_value``.
    """

    kind: str
    pattern: str
    least: int = 0
    least_value: int = 0
    any_case: bool = False

    def holds(self, found: bytes) -> bool:
        if self.least_value:
            sign = min(k for k in (found.find(b":"), found.find(b"=")) if k >= 0)
            value = found[sign + 1 :].lstrip(b" ")
            if value[:1] in (b'"', b"'"):
                value = value[1:]
            return len(value) >= self.least_value
        return len(found) >= self.least


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", least_value=6, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN\x20([A-Z]+\x20)*PRIVATE\x20KEY-----"),
    Rule("platform_token", r"(gh[opsur]_|github_pat_|glpat-|xox[abprs]-)[A-Za-z0-9_-]+", least=20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", least=40),
)


class _Graph:
    """A nondeterministic automaton: per node, its free moves and its moves on sets of bytes."""

    def __init__(self):
        self.free: list[list[int]] = []
        self.moves: list[list[tuple[frozenset[int], int]]] = []

    def node(self) -> int:
        self.free.append([])
        self.moves.append([])
        return len(self.free) - 1

    def closure(self, nodes) -> frozenset[int]:
        seen, todo = set(nodes), list(nodes)
        while todo:
            for n in self.free[todo.pop()]:
                if n not in seen:
                    seen.add(n)
                    todo.append(n)
        return frozenset(seen)


def _parse(pattern: str, any_case: bool):
    """The pattern as nested ``("set", bytes)``, ``("all", parts)``, ``("any", parts)``, ``("many", part, least, most)``."""
    at = 0

    def char() -> int:
        nonlocal at
        c = pattern[at]
        at += 1
        if c == "\\":
            c = pattern[at]
            at += 1
            if c == "x":
                at += 2
                return int(pattern[at - 2 : at], 16)
        return ord(c)

    def one():
        nonlocal at
        if pattern[at] == "(":
            at += 1
            inner = either()
            at += 1
            return inner
        chosen = set()
        if pattern[at] == "[":
            at += 1
            while pattern[at] != "]":
                low = high = char()
                if pattern[at] == "-" and pattern[at + 1] != "]":
                    at += 1
                    high = char()
                chosen |= set(range(low, high + 1))
            at += 1
        else:
            chosen.add(char())
        if any_case:
            chosen |= {b ^ 32 for b in chosen if chr(b).isalpha()}
        return "set", frozenset(chosen)

    def row():
        nonlocal at
        parts = []
        while at < len(pattern) and pattern[at] not in "|)":
            part = one()
            if at < len(pattern) and pattern[at] in "?*+{":
                sign = pattern[at]
                at += 1
                least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}.get(sign, (0, None))
                if sign == "{":
                    end = pattern.index(",}", at)
                    least, at = int(pattern[at:end]), end + 2
                part = ("many", part, least, most)
            parts.append(part)
        return "all", parts

    def either():
        nonlocal at
        parts = [row()]
        while at < len(pattern) and pattern[at] == "|":
            at += 1
            parts.append(row())
        return "any", parts

    return either()


def _build(graph: _Graph, tree, start: int, backwards: bool) -> int:
    """Add ``tree`` after ``start``; returns the node where it ends."""
    kind, inner = tree[0], tree[1]
    if kind == "set":
        end = graph.node()
        graph.moves[start].append((inner, end))
        return end
    if kind == "all":
        for part in reversed(inner) if backwards else inner:
            start = _build(graph, part, start, backwards)
        return start
    end = graph.node()
    if kind == "any":
        for part in inner:
            first = graph.node()
            graph.free[start].append(first)
            graph.free[_build(graph, part, first, backwards)].append(end)
        return end
    _, part, least, most = tree
    for _ in range(least):
        start = _build(graph, part, start, backwards)
    again = graph.node()
    graph.free[start].append(again)
    last = _build(graph, part, again, backwards)
    graph.free[again].append(end)
    graph.free[last].append(end if most else again)
    return end


def automaton(rules: tuple[Rule, ...], backwards: bool) -> tuple[list[list[int]], list[frozenset[int]]]:
    """Transition arrays, and the rules accepted in each state; state 0 is the start.

    Backwards, a match may begin at any byte; forwards, it begins at the first one.
    """
    graph = _Graph()
    root = graph.node()
    ends = {}
    for k, rule in enumerate(rules):
        first = graph.node()
        graph.free[root].append(first)
        ends[_build(graph, _parse(rule.pattern, rule.any_case), first, backwards)] = k
    start = graph.closure([root])
    states, table = {start: 0}, []
    for nodes in iter(todo := [start]):
        targets: list[set[int]] = [set() for _ in range(256)]
        for n in nodes:
            for chosen, to in graph.moves[n]:
                for b in chosen:
                    targets[b].add(to)
        row, known = [], {}
        for reached in map(frozenset, targets):
            if reached not in known:
                to = graph.closure(reached | ({root} if backwards else set()))
                if to not in states:
                    states[to] = len(states)
                    todo.append(to)
                known[reached] = states[to]
            row.append(known[reached])
        table.append(row)
    accepts = [frozenset(ends[n] for n in nodes if n in ends) for nodes in states]
    # Minimise: split groups of states until all members move to the same groups.
    groups, count = [hash(a) for a in accepts], 0
    while len(set(groups)) != count:
        count = len(set(groups))
        names: dict = {}
        groups = [names.setdefault((groups[s], *[groups[t] for t in row]), len(names)) for s, row in enumerate(table)]
    first_of = {}
    for s, g in enumerate(groups):
        first_of.setdefault(g, s)
    return [[groups[t] for t in table[s]] for s in first_of.values()], [accepts[s] for s in first_of.values()]


def _linked(table: list[list[int]], accepts: list[frozenset[int]], absorb: bool) -> list[list]:
    """Each state as the list of the states it leads to, and itself at 256 its number."""
    rows: list[list] = [[None] * 256 + [k] for k in range(len(table))]
    for k, row in enumerate(table):
        rows[k][:256] = [rows[k]] * 256 if absorb and accepts[k] else [rows[t] for t in row]
    return rows


def scanner(rules: tuple[Rule, ...]) -> Callable[[str | None], list[tuple[int, int, int]]]:
    """A function that gives a text's ``(start, end, rule)``, in code points, in order."""
    table, accepts = automaton(rules, backwards=True)
    quick, exact = _linked(table, accepts, True), _linked(table, accepts, False)
    own = [automaton((rule,), backwards=False) for rule in rules]

    def longest(rule: int, data: bytes, start: int) -> int:
        moves, accepted = own[rule]
        dead = next((k for k, row in enumerate(moves) if not accepted[k] and set(row) == {k}), -1)
        state, end = 0, start
        for at in range(start, len(data)):
            state = moves[state][data[at]]
            if state == dead:
                break
            if accepted[state]:
                end = at + 1
        return end

    def scan(text: str | None) -> list[tuple[int, int, int]]:
        data = text.encode("utf-8", "replace") if text else b""
        back = data[::-1]
        if not accepts[reduce(getitem, back, quick[0])[256]]:
            return []
        starts: list[list[int]] = [[] for _ in rules]
        state, at = exact[0], len(data)
        for b in back:
            state, at = state[b], at - 1
            for rule in accepts[state[256]]:
                starts[rule].append(at)
        found = []
        for rule, places in enumerate(starts):
            end = 0
            for start in reversed(places):
                if start >= end:
                    end = longest(rule, data, start)
                    if rules[rule].holds(data[start:end]):
                        found.append((start, end, rule))
        if found and len(data) != len(text):
            # Every byte but those that go on with a character starts a code point.
            before = np.append(0, np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)).tolist()
            place = before.__getitem__
            found = [(place(a), place(b), rule) for a, b, rule in found]
        return sorted(found, key=lambda x: (x[0], x[2]))

    return scan


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``documents(doc_id, text)``.

    ``spans`` is an array of ``(kind, start, end)`` by start, then in the rules' order; places are
    code points, and the end is exclusive. Matches of one rule don't overlap; the leftmost and
    longest comes first. Null and empty texts have none. Repeated rows are answered each, other
    columns are ignored, and an empty table gives no rows.
    """

    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = scanner(rules)
        for batch in batches:
            found = [[{"kind": rules[r].kind, "start": a, "end": b} for a, b, r in scan(t.as_py())] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long>>"
    )
