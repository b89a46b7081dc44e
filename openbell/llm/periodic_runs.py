"""Passages that repeat themselves: words that recur at a fixed period.

Generated or broken text often loops ("and then and then and then").  A run is
a stretch of consecutive words that repeats its first ``period`` words at least
``MIN_REPEATS`` times and that no neighbouring word continues.

Runs are found with a dictionary of basic factors.  For every power of two it
names the stretch of that many words at each position, so that equal stretches
share a name.  Where a stretch comes back within twice its length, and once more
after the same distance, that distance is proposed as a period.  The names then
tell how far the repetition reaches to both sides, and runs proposed by several
lengths are kept once.  The work for n words is n log n, whatever they repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openbell.llm.batches import prepare, slices

MIN_REPEATS = 4
MIN_WORDS = 6
RUN = "struct<start: long, length: long, period: long>"
_RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


def _shared_names(keys: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Names for the stretches at positions ``at``, equal where their keys are;
    -1 where no other stretch has the key.  One -1 follows the last position."""
    names = np.full(size + 1, -1, np.int64)
    _, found, counts = np.unique(keys, return_inverse=True, return_counts=True)
    shared = counts[found] > 1
    names[at[shared]] = found[shared]
    return names


def basic_factors(words: np.ndarray) -> list[np.ndarray]:
    """The names of all stretches of 1, 2, 4, ... words, up to the greatest
    length at which any stretch occurs twice."""
    size, width, levels = len(words), 1, []
    names = _shared_names(words, np.arange(size), size)
    while (names >= 0).any():
        levels.append(names)
        at = np.flatnonzero(names[:max(size - width, 0)] >= 0)
        at = at[names[at + width] >= 0]
        names = _shared_names(names[at] * size + names[at + width], at, size)
        width *= 2
    return levels


def _agreement(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray, forward: bool) -> np.ndarray:
    """How many words agree from each pair of positions on, or before it."""
    size, reach = len(levels[0]) - 1, np.zeros(len(left), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        names, width = levels[level], 1 << level
        shift = reach if forward else -reach - width
        a, b = left + shift, right + shift
        first = names[np.clip(a, 0, size)]
        reach += width * ((a >= 0) & (first >= 0) & (first == names[np.clip(b, 0, size)]))
    return reach


def find_runs(words: np.ndarray) -> np.ndarray:
    """``start, length, period`` of every run in a sequence of word numbers,
    by start, then period."""
    levels, found = basic_factors(words), [np.empty((0, 3), np.int64)]
    for level, names in enumerate(levels):
        at = np.flatnonzero(names >= 0)
        at = at[np.argsort(names[at], kind="stable")]
        gap = np.zeros(len(names), np.int64)
        gap[at[:-1]] = np.where(names[at[1:]] == names[at[:-1]], np.diff(at), 0)
        gap[gap > 2 << level] = 0
        # Three occurrences at equal distances; of adjoining ones the first is enough.
        steady = np.where((gap > 0) & (gap[np.minimum(np.arange(len(gap)) + gap, len(gap) - 1)] == gap), gap, 0)
        left = np.flatnonzero((steady > 0) & (steady != np.r_[0, steady[:-1]]))
        period = steady[left]
        start = left - _agreement(levels, left, left + period, forward=False)
        end = left + period + _agreement(levels, left, left + period, forward=True)
        length = end - start
        long = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
        found.append(np.stack([start, length, period], axis=1)[long])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _strongest(runs: list[list[int]]) -> dict | None:
    """The run with the most repeats, the first of equal ones."""
    best = None
    for start, length, period in runs:
        if best is None or length * best[2] > best[1] * period:
            best = (start, length, period)
    return best and dict(zip(("start", "length", "period"), best))


def _examine(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(parts, "text"):
        texts = [(text or b"").split() for text in part.column("text").to_pylist()]
        ends = np.cumsum([0, *map(len, texts)])
        numbers: dict[tuple[int, bytes], int] = {}
        # A word has another number in each text, so nothing repeats across texts.
        words = np.fromiter((numbers.setdefault((k, word), len(numbers))
                             for k, text in enumerate(texts) for word in text), np.int64, ends[-1])
        runs = find_runs(words)
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(edges)[:-1] == 0
        bounds = np.searchsorted(runs[:, 0], ends)
        inside, collapsed = [], []
        for k, text in enumerate(texts):
            own = runs[bounds[k]:bounds[k + 1]] - [ends[k], 0, 0]
            inside.append(own.tolist())
            if len(own):
                text = [text[i] for i in np.flatnonzero(kept[ends[k]:ends[k + 1]])]
            collapsed.append(b" ".join(text))
        flat = [pa.array([run[c] for own in inside for run in own], pa.int64()) for c in range(3)]
        yield pa.RecordBatch.from_arrays([
            part.column("doc_id"),
            pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                     pa.StructArray.from_arrays(flat, fields=list(_RUN))),
            pa.array([_strongest(own) for own in inside], _RUN),
            pa.array(collapsed, pa.binary())], ["doc_id", "runs", "strongest", "text"])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Find the runs of every text and keep each run's first period only.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    for every row: ``doc_id``, ``runs`` (start, length and period in words, by
    start, then period), ``strongest`` (the run with the most repeats, null
    without runs) and ``text``, the words left, joined by single spaces.  Words
    are separated by ASCII white space and compared as written.  A text that is
    null, empty or blank has no runs and gives an empty text.  Rows that repeat
    a doc_id are each judged by their text; an empty table gives an empty result.
    """
    prepare(documents.sparkSession, __name__)
    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(_examine, f"doc_id long, runs array<{RUN}>, strongest {RUN}, text binary")
            .withColumn("text", F.col("text").cast("string")))
