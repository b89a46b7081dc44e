"""Repeated passages, conversation repair and the source mix against plain
brute-force versions.  All texts and chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from openbell.llm import queries
from openbell.llm.batches import ROW
from openbell.llm.conversation_repair import cheapest_edits, repair_conversations
from openbell.llm.periodic_runs import collapse_runs, find_runs
from openbell.llm.source_mix import mix_sources, source_targets

DOCS = "doc_id long, text string, source string, runs string, strongest int, size int, slot string"


def every_run(words):
    """All maximal stretches of a smallest period with four repeats."""
    found = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.add((start, end - start, period))
            start = end - period + 1
    # A stretch with a smaller period is listed under that one.
    return sorted(run for run in found if not any(
        run[0] >= s and run[0] + run[1] <= s + n and p < run[2] for s, n, p in found))


@pytest.mark.parametrize("seed", range(40))
def test_runs_of_random_words(seed):
    rng = random.Random(seed)
    words = []
    while len(words) < rng.choice([0, 5, 60, 400]):
        unit = [rng.randrange(rng.choice([1, 2, 3, 30])) for _ in range(rng.randint(1, 12))]
        words += unit * rng.randint(1, 9) + unit[:rng.randint(0, len(unit))]
    assert [tuple(run) for run in find_runs(np.array(words, np.int64)).tolist()] == every_run(words)


def test_runs_of_texts(spark):
    loop = "so it goes on and " * 5
    texts = [None, "", " \t\n", "one two", "ha " * 9, f"First {loop}then\nstop", loop, loop + loop, "é " * 6,
             "up down " * 50_000]
    rows = [(k, text, "s", "r", 0, 0, "x") for k, text in enumerate(texts)]
    got = {row.doc_id: row for row in collapse_runs(spark.createDataFrame(rows + rows[-3:], DOCS)).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        words = (text or "").split()
        if k < 9:
            runs = every_run(words)
            assert [tuple(run) for run in got[k].runs] == runs
            gone = {i for start, length, period in runs for i in range(start + period, start + length)}
            assert got[k].text == " ".join(word for i, word in enumerate(words) if i not in gone)
    assert [tuple(run) for run in got[9].runs] == [(0, 100_000, 2)] and got[9].text == "up down"
    assert got[5].strongest == (1, 25, 5) and got[0].strongest is None
    empty = spark.createDataFrame([], DOCS)
    assert collapse_runs(empty).count() == 0 == queries.repeated_passages(empty).count()
    digest = {row.doc_id: row for row in queries.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert (digest[4].n_runs, digest[4].start, digest[4].length, digest[4].period) == (1, 0, 9, 1)
    assert digest[4].exponent_milli == 9000 and digest[0].exponent_milli is None
    assert digest[4].runs_sha256 == hashlib.sha256(b"0,9,1\n").hexdigest()
    assert digest[0].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def least_repair(turns):
    """The cheapest edits by trying all edit lists in the order of their cost."""
    heap, costs = [(0, "", "", 0)], {"K": 0, "R": 2, "D": 3, "I": 2}
    while heap:
        cost, audit, roles, read = heapq.heappop(heap)
        if read == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        steps = [("I", role, read) for role in "ua"]
        if read < len(turns):
            role, fault = turns[read]
            steps.append(("D", "", read + 1))
            if fault not in ("blank", "duplicate"):
                steps += [("K", role, read + 1), ("R", "u", read + 1), ("R", "a", read + 1)]
        for edit, role, then in steps:
            if re.fullmatch("s?(ua)*u?", roles + role):
                extra = edit in "KR" and turns[read][1] == "truncated"
                heapq.heappush(heap, (cost + costs[edit] + extra, audit + edit, roles + role, then))


@pytest.mark.parametrize("seed", range(60))
def test_repairs_are_the_cheapest(seed):
    rng = random.Random(seed)
    turns = tuple((rng.choice("suuaa "), rng.choice(["sound", "sound", "truncated", "blank", "duplicate"]))
                  for _ in range(rng.randint(0, 5)))
    assert cheapest_edits(turns) == least_repair(turns)


def test_repaired_conversations(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."),
            (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 3, "assistant", "Well"),
            (3, None, None, None), (3, 2, "system", "Be kind!"), (3, 5, "user", "So?"),
            *[(4, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(4000)]]
    turns = spark.createDataFrame([(*row, "x", 1) for row in rows],
                                  "conv_id long, turn int, role string, text string, audit string, cost int")
    more = spark.createDataFrame([(k,) for k in (1, 2, 3, 4, 5, 5)], "conv_id long")
    got = {row.conv_id: row for row in repair_conversations(turns, more).collect()}
    assert len(got) == 5
    assert got[1][1:] == (0, 0, 0, 0, 0, 0, "KK", [("user", "Hi."), ("assistant", "Hello.")])
    assert got[2][1:] == (2, 0, 1, 1, 1, 4, "KDK", [("user", "Hi."), ("assistant", "Well")])
    assert got[3][1:] == (2, 1, 0, 0, 1, 5, "DKKI", [("system", "Be kind!"), ("user", "So?"), ("assistant", "")])
    assert got[4].audit == "K" * 4000 and got[4].cost == 0
    assert got[5][1:] == (0, 0, 0, 0, 0, 0, "", [])
    digest = {row.conv_id: row.repaired_sha256 for row in queries.repaired_conversations(turns, more).collect()}
    assert digest[3] == hashlib.sha256(b"system:Be kind!\nuser:So?\nassistant:").hexdigest()
    assert digest[5] == hashlib.sha256(b"").hexdigest()
    assert repair_conversations(turns.limit(0)).count() == 0


def shared_out(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Targets by sharing the excess of full sources again and again."""
    names = sorted((name for name in sizes if name is not None), key=str.encode) + [None] * (None in sizes)
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    full = set()
    while True:
        rest = share * sum(sizes.values()) - sum(most * sizes[name] for name in full)
        total = sum(weight[name] for name in names if name not in full) or 1
        out = {name: most * sizes[name] if name in full else rest * weight[name] / total for name in names}
        over = {name for name in names if name not in full and out[name] > most * sizes[name] + 1e-9}
        if not over:
            return out
        full |= over


@pytest.mark.parametrize("seed", range(6))
def test_targets(spark, seed):
    rng = random.Random(seed)
    sizes = {name: rng.choice([0, 3, 40, 1000, 90_000]) for name in ["b", "B", "é", "z", "zz", "a", None][:rng.randint(1, 7)]}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {row.source: row.target for row in source_targets(rows).collect()}
    assert got == pytest.approx(shared_out(sizes))


def test_mix(spark):
    rng = random.Random(5)
    texts = [" \n".join(["w"] * rng.choice([0, 1, 7, 300, 5000])) or None for _ in range(300)]
    rows = [(k // 2, text, rng.choice(["big"] * 5 + ["small", "Other", None]), "r", 0, 0, "x")
            for k, text in enumerate(texts)] + [(0, "w w w", "big", "r", 0, 0, "x")] * 3
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    mix = mix_sources(docs, block_words=64).collect()
    sizes, taken, slots = defaultdict(int), defaultdict(int), defaultdict(int)
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
    target, by_row = shared_out(sizes), defaultdict(int)
    for piece in mix:
        taken[piece.source] += piece.words
        by_row[piece[ROW], piece.size] += piece.words
        if piece.slot is not None:
            slots[piece.slot] += piece.words
    assert len(by_row) == len(rows)
    assert taken == pytest.approx(target, abs=1)
    assert all(words <= 2 * size for (_, size), words in by_row.items())
    last = max(slots)
    assert all(words <= 64 for slot, words in slots.items() if slot < last)
    # Any stretch of the mix has nearly the wanted share of each source.
    part = defaultdict(int)
    for piece in mix:
        if piece.slot is not None and last // 3 <= piece.slot < 2 * last // 3:
            part[piece.source] += piece.words
    for source in sizes:
        assert part[source] / sum(part.values()) == pytest.approx(target[source] / sum(target.values()), abs=0.02)

    def digest(frame):
        return sorted((row.doc_id, row.size, row.words, row.slot or 0) for row in frame)

    assert digest(mix_sources(docs.repartition(2), block_words=64).collect()) == digest(mix)
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(docs.where("text is null")).select("words").distinct().collect() == [(0,)]
