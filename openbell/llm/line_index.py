"""Repeated lines across documents, in an index that can grow and shrink.

The index holds exact tables, of which documents hold which long lines and how
often each line is held, and cuckoo filters over the lines that are held often
enough to be dropped.  The filters, one a shard of the lines, are small and go
to every task; only lines that pass one are looked up in the exact table.
Adding and removing documents updates the tables and filters by the changed
lines alone, so the effect of any document can be taken back.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openbell.llm.batches import BROADCAST_ROWS, prepare, slices, written

SPACE = b" \t\n\x0b\x0c\r"
SHARDS = 64
SLOTS = 4                       # fingerprints a bucket holds
FILTER_BYTES = 256 << 20        # filters that a task gets at a time


class LineIndex(NamedTuple):
    held: DataFrame             # key, doc_id: once for each document and long line
    counts: DataFrame           # key, docs, last_doc: in how many documents, and the largest id
    filters: DataFrame          # shard, filter: the keys held by at least min_docs documents
    min_docs: int
    min_chars: int


class CuckooFilter:
    """16-bit fingerprints in either of two buckets; a full table is followed
    by another of twice its size.  Keys are 16-byte digests."""

    def __init__(self, keys: int = 0):
        self.tables = [self._table(keys)]

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter of one table that holds all ``keys``."""
        size = len(keys)
        while True:
            own = cls(size)
            own.add(keys)
            if len(own.tables) == 1:
                return own
            size = 2 * size + 1

    @staticmethod
    def _table(keys: int) -> np.ndarray:
        return np.zeros((1 << max(4, (int(keys / SLOTS / 0.8)).bit_length()), SLOTS), np.uint16)

    @staticmethod
    def _places(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mask = np.uint64(len(table) - 1)
        prints = (keys[:, 1] >> np.uint64(48)) | np.uint64(1)
        first = keys[:, 0] & mask
        return prints.astype(np.uint16), first, first ^ (prints * np.uint64(0x5BD1E995) & mask)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), bool)
        for table in self.tables:
            prints, first, second = self._places(keys, table)
            found |= ((table[first] == prints[:, None]) | (table[second] == prints[:, None])).any(axis=1)
        return found

    def add(self, keys: np.ndarray) -> None:
        for key in keys:
            if not self._add(self.tables[-1], key[None]):
                self.tables.append(np.zeros((2 * len(self.tables[-1]), SLOTS), np.uint16))
                self._add(self.tables[-1], key[None])

    def _add(self, table: np.ndarray, key: np.ndarray) -> bool:
        prints, first, second = (int(x[0]) for x in self._places(key, table))
        path, bucket = [], first
        for turn in range(200):
            for place in (first, second) if not turn else (bucket,):
                free = np.flatnonzero(table[place] == 0)
                if len(free):
                    table[place, free[0]] = prints
                    return True
            slot = turn % SLOTS
            path.append((bucket, slot, int(table[bucket, slot])))
            prints, table[bucket, slot] = int(table[bucket, slot]), prints
            bucket ^= prints * 0x5BD1E995 & (len(table) - 1)
        for bucket, slot, value in reversed(path):  # nothing is lost: put back what moved
            table[bucket, slot] = value
        return False

    def remove(self, keys: np.ndarray) -> None:
        for key in keys:
            for table in self.tables:
                prints, first, second = (int(x[0]) for x in self._places(key[None], table))
                at = [(b, s) for b in (first, second) for s in np.flatnonzero(table[b] == prints)]
                if at:
                    table[at[0]] = 0
                    break


def _numbers(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line without outer white space and with A-Z in lower case;
    None for lines of fewer than ``min_chars`` characters."""
    line = line.strip(SPACE).lower()
    if len(line) < min_chars or not line.isascii() and len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


def _held(documents: DataFrame, min_chars: int) -> DataFrame:
    def keys(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts, "text"):
            found = [{line_key(line, min_chars) for line in (text or b"").split(b"\n")} - {None}
                     for text in part.column("text").to_pylist()]
            owners = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array([key for own in found for key in own], pa.binary()),
                 part.column("doc_id").take(pa.array(owners))], ["key", "doc_id"])

    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        keys, "key binary, doc_id long")


def _counted(held: DataFrame) -> DataFrame:
    return held.groupBy("key").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last_doc"))


def _shard():
    return F.pmod(F.xxhash64("key"), F.lit(SHARDS)).cast("int").alias("shard")


FILTERS = "shard int, filter binary, tables int"


def _filled(changes: DataFrame, filters: DataFrame) -> DataFrame:
    """Apply ``shard, key, enters`` to the shards' filters; a shard without one
    gets a new filter of one table."""
    def apply(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        shard = int((old if len(old) else new)["shard"].iloc[0])
        enters = new["enters"].astype(bool)
        entering = _numbers(new["key"][enters].tolist())
        if len(old):
            own = CuckooFilter()
            own.tables = pickle.loads(old["filter"].iloc[0])
            own.remove(_numbers(new["key"][~enters].tolist()))
            own.add(entering)
        else:
            own = CuckooFilter.of(entering)
        return pd.DataFrame({"shard": [shard], "filter": [pickle.dumps(own.tables)], "tables": [len(own.tables)]})

    return filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(apply, FILTERS)


def _often(counts: DataFrame, min_docs: int) -> DataFrame:
    """The keys that belong into the filters, as changes to empty ones."""
    return counts.where(F.col("docs") >= min_docs).select(_shard(), "key", F.lit(True).alias("enters"))


def index_lines(documents: DataFrame, min_docs: int = 5, min_chars: int = 40) -> LineIndex:
    """Index the long lines of whole documents.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Every row counts
    as one document, so rows that repeat a doc_id count each.
    """
    prepare(documents.sparkSession, __name__)
    held = written(_held(documents, min_chars), "held-lines")
    counts = written(_counted(held), "line-counts")
    none = counts.sparkSession.createDataFrame([], FILTERS)
    return LineIndex(held, counts, written(_filled(_often(counts, min_docs), none), "line-filters"), min_docs, min_chars)


def _changed(index: LineIndex, held: DataFrame, touched: DataFrame) -> LineIndex:
    """The index after ``held`` replaced its references; ``touched`` has the
    keys whose documents changed."""
    fresh = written(_counted(held.join(touched, "key", "left_semi")), "line-counts")
    counts = written(index.counts.join(touched, "key", "left_anti").unionByName(fresh), "line-counts")
    was = index.counts.select("key", (F.col("docs") >= index.min_docs).alias("was"))
    now = fresh.select("key", (F.col("docs") >= index.min_docs).alias("now"))
    changes = (touched.join(was, "key", "left").join(now, "key", "left").na.fill(False)
               .where("was <> now").select(_shard(), "key", F.col("now").alias("enters")))
    filters = written(_filled(changes, index.filters), "line-filters")
    # A key may look like another's in a second table, so removals are safe only in
    # filters of one: those that have grown are built again from the exact counts.
    grown = F.broadcast(filters.where("tables > 1").select("shard"))  # at most SHARDS rows
    built = _filled(_often(counts, index.min_docs).join(grown, "shard"), filters.where("false"))
    filters = written(filters.where("tables = 1").unionByName(built), "line-filters")
    return index._replace(held=held, counts=counts, filters=filters)


def add_documents(index: LineIndex, documents: DataFrame) -> LineIndex:
    """A new index that also holds ``documents``."""
    prepare(documents.sparkSession, __name__)
    new = written(_held(documents, index.min_chars), "held-lines")
    return _changed(index, written(index.held.unionByName(new), "held-lines"), new.select("key").distinct())


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """A new index without the documents whose ``doc_id`` is given, as if they
    had never been added."""
    prepare(doc_ids.sparkSession, __name__)
    ids = doc_ids.select("doc_id").distinct()
    gone = written(index.held.join(ids, "doc_id", "left_semi").select("key").distinct(), "gone-lines")
    return _changed(index, written(index.held.join(ids, "doc_id", "left_anti"), "held-lines"), gone)


def _groups(sizes: list[tuple[int, int]]) -> list[list[int]]:
    """Shards, given with their filters' bytes, in groups of FILTER_BYTES at most;
    a larger filter has a group of its own."""
    groups, room = [], 0
    for shard, size in sorted(sizes):
        if size > room or not groups:
            groups.append([])
            room = FILTER_BYTES
        groups[-1].append(shard)
        room -= size
    return groups


def _passing(index: LineIndex, shards: list[int]) -> DataFrame:
    """``key, doc_id``: the held lines of some shards that pass their filters."""
    own = index.filters.where(F.col("shard").isin(shards)).collect()
    shared = index.held.sparkSession.sparkContext.broadcast({row.shard: bytes(row.filter) for row in own})

    def passing(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = {}
        for shard, tables in shared.value.items():
            filters[shard] = CuckooFilter()
            filters[shard].tables = pickle.loads(tables)
        for part in parts:
            shards = part.column("shard").to_numpy()
            keys, keep = _numbers(part.column("key").to_pylist()), np.zeros(part.num_rows, bool)
            for shard in np.unique(shards):
                own = np.flatnonzero(shards == shard)
                keep[own] = filters[shard].contains(keys[own])
            yield part.select(["key", "doc_id"]).filter(pa.array(keep))

    return (index.held.select("key", "doc_id", _shard()).where(F.col("shard").isin(shards))
            .mapInArrow(passing, "key binary, doc_id long"))


def _droppable(index: LineIndex) -> DataFrame:
    """``doc_id, keys``: the lines that each document loses."""
    sizes = index.filters.select("shard", F.length("filter")).collect()  # at most SHARDS rows
    lines = index.held.select("key", "doc_id").where("false")
    for shards in _groups([tuple(row) for row in sizes]):
        lines = lines.unionByName(_passing(index, shards))
    often = index.counts.where(F.col("docs") >= index.min_docs)
    return (lines.join(often, "key").where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
            .groupBy("doc_id").agg(F.collect_set("key").alias("keys")))


def drop_repeated_lines(documents: DataFrame, index: LineIndex) -> DataFrame:
    """Take repeated lines out of every document but the last that holds them.

    A line of at least ``min_chars`` characters that at least ``min_docs``
    documents of the index hold stays only in the one with the largest doc_id.
    Returns all columns of ``documents`` with ``text`` replaced by the other
    lines, and adds ``n_lines``, the lines before, and ``n_dropped``.  A null
    or empty text is one empty line and becomes an empty text.
    """
    prepare(documents.sparkSession, __name__)
    min_chars = index.min_chars
    dropped = written(_droppable(index), "dropped-lines")
    lost = dropped.select(F.col("doc_id").alias("_id"), F.col("keys").alias("_keys"))
    if (lost.agg(F.sum(F.size("_keys") + 1)).first()[0] or 0) <= BROADCAST_ROWS:
        lost = F.broadcast(lost)
    joined = documents.join(
        lost, F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id")

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def rewrite(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, keys):
            lines = (text or "").split("\n")
            kept = lines
            if own is not None and len(own):
                own = set(map(bytes, own))
                kept = [line for line in lines if line_key(line.encode(), min_chars) not in own]
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    out = joined.withColumn("_new", rewrite("text", "_keys"))
    return out.select(*[F.col("_new.text").alias("text") if c == "text" else F.col(c) for c in documents.columns],
                      "_new.n_lines", "_new.n_dropped")
