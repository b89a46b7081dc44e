"""Benchmark items in documents, found through error budgets.

An item that may appear with up to k edits is cut into k + 1 pieces: however
the edits fall, one piece is untouched.  One automaton finds all pieces in a
document at once, and each hit is verified by bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openbell.llm.batches import prepare, slices

ERROR_RATE = 0.06               # edits allowed for each character of an item
LEAST_CHARS = 24                # shorter items must be there exactly, as whole words
ITEMS_BYTES = 8 << 20           # item texts searched in one pass over the documents


def normalized(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def budget_of(item: str) -> int:
    """The edits with which an item still counts as found."""
    return int(len(item) * ERROR_RATE) if len(item) >= LEAST_CHARS else 0


def pieces_of(item: str) -> list[tuple[int, str]]:
    """Places and texts of the error budget plus one equal pieces of an item."""
    count = budget_of(item) + 1
    cuts = [len(item) * k // count for k in range(count + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def nearest_match(item: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``item`` to any part of ``text`` and where
    that part ends, by Myers' bit-parallel recurrence over the item's bits."""
    where: dict[str, int] = {}
    for k, character in enumerate(item):
        where[character] = where.get(character, 0) | 1 << k
    ones, last = (1 << len(item)) - 1, 1 << len(item) - 1
    more, less = ones, 0        # where the distance grows or falls down the item
    distance = best = len(item)
    end = 0
    for k, character in enumerate(text):
        found = where.get(character, 0) | less
        diagonal = (more + (found & more) ^ more) | found
        right_more, right_less = less | ones & ~(more | diagonal), more & diagonal
        distance += bool(right_more & last) - bool(right_less & last)
        right_more = right_more << 1 & ones
        less, more = right_more & diagonal, right_less << 1 & ones | ones & ~(right_more | diagonal)
        if distance < best:
            best, end = distance, k + 1
    return best, end


def _items(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of a bounded size."""
    usable = benchmark.where("text is not null").select("item_id", "text")
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // ITEMS_BYTES + 1
    for block in range(blocks):
        own = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = sorted({(row.item_id, normalized(row.text)) for row in own.collect()}, key=repr)
        yield [(item_id, text) for item_id, text in items if text]


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item that a document holds with at most its error
    budget of edits, ignoring case and the width of white space.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored.  Returns ``doc_id, item_id, distance,
    end, item_chars``: the fewest edits, where that match ends in the normalized
    text, and the item's length there.  Items of fewer than ``LEAST_CHARS``
    characters are found only exactly and as whole words, and say little about
    where a text is from.  Null and empty texts and items match nothing; rows that
    repeat a document give repeated matches.
    """
    prepare(documents.sparkSession, __name__)
    docs = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = documents.sparkSession.createDataFrame([], schema := "doc_id long, item_id long, distance int, end int, item_chars int")
    for items in _items(benchmark):
        if items:
            found = found.union(docs.mapInArrow(_search(docs, items), schema))
    return found


def _search(docs: DataFrame, items: list[tuple[int, str]]):
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        items, places = shared.value, {}
        for number, (_, item) in enumerate(items):
            for start, piece in pieces_of(item):
                places.setdefault(piece, []).append((number, start + len(piece) - 1))
        automaton = ahocorasick.Automaton()
        for piece, owners in places.items():
            automaton.add_word(piece, owners)
        automaton.make_automaton()
        for part in slices(parts, "text"):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                text = normalized((text or b"").decode("utf-8", "replace"))
                starts: dict[int, set[int]] = {}
                for end, owners in automaton.iter(text):
                    for number, back in owners:
                        starts.setdefault(number, set()).add(end - back)
                for number, likely in starts.items():
                    match = _verified(items[number][1], text, sorted(likely))
                    if match:
                        rows.append((doc_id, items[number][0], *match, len(items[number][1])))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(
                    (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()))],
                ["doc_id", "item_id", "distance", "end", "item_chars"])

    return search


def _verified(item: str, text: str, starts: list[int]) -> tuple[int, int] | None:
    """The best match near any of the places where a piece puts the item."""
    if len(item) < LEAST_CHARS:
        return next(((0, start + len(item)) for start in starts if not (
            text[start - 1:start].isalnum() or text[start + len(item):start + len(item) + 1].isalnum())), None)
    budget, best, checked = budget_of(item), None, -1
    for start in starts:
        if text.startswith(item, max(start, 0)):
            return 0, max(start, 0) + len(item)
    for start in starts:
        low, high = max(0, start - budget), start + len(item) + budget
        if high <= checked:
            continue
        distance, end = nearest_match(item, text[low:high + budget])
        checked = high + budget
        if distance <= budget and (best is None or distance < best[0]):
            best = distance, low + end
    return best
