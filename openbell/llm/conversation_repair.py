"""Conversations brought back into shape with the cheapest edits.

A well-formed conversation is empty, or holds pairs of a user's and an
assistant's turn, with at most one system turn before them.  Each turn can be
kept, given another role or deleted, and empty turns can be inserted; blank and
repeated turns must go.

Edits form a lattice: a node is the number of turns read and the role written
last.  Two searches with a heap each start from both ends of the lattice and
take the nearest node first.  They go on until no crossing as cheap as the best
can be missing.  Of all equally cheap edit lists the alphabetically least is
taken, so the result does not depend on the order in which nodes were found.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openbell.llm.batches import prepare

KEEP, REROLE, INSERT, DELETE = "K", "R", "I", "D"
COST = {KEEP: 0, REROLE: 2, INSERT: 2, DELETE: 3}
TRUNCATED_COST = 1              # for a turn that stays though its end is missing
BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", "sound"
ENDS = ".!?"
SPACE = " \t\n\v\f\r"

# The initial of the role written last leads to the initials that may follow.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
LAST = ("", "a")
ROLE = {"u": "user", "a": "assistant"}
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, turns array<struct<role: string, text: string>>")
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

Node = tuple[int, str]


def _edits(turns: tuple[tuple[str, str], ...], node: Node) -> Iterator[tuple[Node, str, int]]:
    """The nodes that one edit leads to, with the edit and its cost."""
    read, last = node
    for role in set(NEXT[last]) & set(ROLE):
        yield (read, role), INSERT, COST[INSERT]
    if read == len(turns):
        return
    initial, fault = turns[read]
    yield (read + 1, last), DELETE, COST[DELETE]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST * (fault == TRUNCATED)
        if initial and initial in NEXT[last]:
            yield (read + 1, initial), KEEP, COST[KEEP] + extra
        for role in set(NEXT[last]) & set(ROLE):
            yield (read + 1, role), REROLE, COST[REROLE] + extra


def _reversed_edits(turns: tuple[tuple[str, str], ...], node: Node) -> Iterator[tuple[Node, str, int]]:
    """The nodes from which one edit leads to ``node``."""
    for read in (node[0], node[0] - 1):
        for last in NEXT if read >= 0 else ():
            for target, edit, cost in _edits(turns, (read, last)):
                if target == node:
                    yield (read, last), edit, cost


class _Search:
    """A search that settles the nearest node first and remembers, for every
    node, all edits through which it is reached at the least cost."""

    def __init__(self, turns, starts, steps):
        self.turns, self.steps = turns, steps
        self.cost = {node: 0 for node in starts}
        self.links: dict[Node, list[tuple[Node, str]]] = defaultdict(list)
        self.settled: set[Node] = set()
        self.heap = [(0, node) for node in starts]
        heapq.heapify(self.heap)

    def nearest(self) -> float:
        while self.heap and self.heap[0][1] in self.settled:
            heapq.heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def settle(self) -> Node:
        cost, node = heapq.heappop(self.heap)
        self.settled.add(node)
        for other, edit, more in self.steps(self.turns, node):
            known = self.cost.get(other, float("inf"))
            if cost + more < known:
                self.cost[other], self.links[other] = cost + more, []
                heapq.heappush(self.heap, (cost + more, other))
            if cost + more <= known:
                self.links[other].append((node, edit))
        return node


@lru_cache(maxsize=10_000)
def cheapest_edits(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """Cost and edits of the best repair, given each turn's role initial and
    fault.  Conversations with the same pattern share the search."""
    ahead = _Search(turns, [(0, "")], _edits)
    back = _Search(turns, [(len(turns), last) for last in LAST], _reversed_edits)
    best = float("inf")
    while ahead.nearest() + back.nearest() <= best:
        side, other = (ahead, back) if ahead.nearest() <= back.nearest() else (back, ahead)
        node = side.settle()
        if node in other.cost:
            best = min(best, side.cost[node] + other.cost[node])

    # Every cheapest path leaves the nodes settled from the start over one of these edits.
    onward: dict[Node, set[tuple[str, Node]]] = defaultdict(set)
    open_nodes = []
    for node in ahead.settled:
        if node in back.cost and ahead.cost[node] + back.cost[node] == best:
            open_nodes.append(node)
        for target, edit, cost in _edits(turns, node):
            if target in back.settled and ahead.cost[node] + cost + back.cost[target] == best:
                onward[node].add((edit, target))
                open_nodes.append(node)
    seen = set(open_nodes)
    while open_nodes:
        node = open_nodes.pop()
        for before, edit in ahead.links[node]:
            onward[before].add((edit, node))
            if before not in seen:
                seen.add(before)
                open_nodes.append(before)

    # All places that the least list of edits so far can have led to.
    places, audit = {(0, "")}, []
    while not any(read == len(turns) and last in LAST for read, last in places):
        steps = {step for place in places
                 for step in onward[place] | {(edit, node) for node, edit in back.links[place]
                                              if place in back.settled}}
        least = min(edit for edit, _ in steps)
        places = {node for edit, node in steps if edit == least}
        audit.append(least)
    return int(best), "".join(audit)


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn, given role and text in order."""
    seen, out = set(), []
    for turn in turns:
        text = turn[1].rstrip(SPACE)
        out.append(BLANK if not text else DUPLICATE if turn in seen else
                   TRUNCATED if text[-1] not in ENDS else SOUND)
        seen.add(turn)
    return out


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The conversation after the edits of ``audit``."""
    out, rest, last = [], iter(turns), ""
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = next(ROLE[initial] for initial in NEXT[last] if initial in ROLE)
        out.append((role, text))
        last = role[:1]
    return out


def _report(numbers: list[int | None], turns: list[tuple[str, str]]) -> tuple:
    known = {number for number in numbers if number is not None}
    found, initials = faults(turns), [role[:1] for role, _ in turns]
    cost, audit = cheapest_edits(tuple(zip(initials, found)))
    return (max(known) - min(known) + 1 - len(known) if known else 0,
            *(found.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)),
            sum(first + second not in ("su", "ua", "au") for first, second in zip(initials, initials[1:])),
            cost, audit, [{"role": role, "text": text} for role, text in apply_edits(turns, audit)])


def _repair(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        rows = [_report([turn["turn"] for turn in turns], [(turn["role"], turn["text"]) for turn in turns])
                for turns in part.column("turns").to_pylist()]
        kinds = [pa.int64()] * 6 + [pa.string(), _TURNS]
        yield pa.RecordBatch.from_arrays(
            [part.column("conv_id"), *(pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds))],
            ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Repair every conversation and say what was wrong with it.

    Needs ``conv_id, turn, role, text``; other columns are ignored.  Returns a
    row for each conversation: ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate`` and ``truncated`` (turns by their first fault), ``illegal``
    (neighbouring roles that must not follow each other), ``cost`` and ``audit``
    (an initial for each edit: Keep, Rerole, Insert, Delete) and the repaired
    ``turns``.

    Turns are read by number, those without one first; equal numbers by role and
    text.  A null role or text counts as one space, so such a text is blank.
    Repeated rows are duplicates.  With ``conversations``, its ``conv_id`` values
    without a turn get a row too, with zeros and no edits.  An empty table gives
    an empty result.  A conversation is one row of the result and is repaired in
    one piece, like a document; its turns meet in one shuffle.
    """
    prepare(turns.sparkSession, __name__)
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                    F.coalesce("text", F.lit(" ")).alias("text"))
    rows = turns.select("conv_id", turn.alias("_turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    return (rows.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list("_turn")).alias("turns"))
            .mapInArrow(_repair, REPORT))
