"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents are compared as sets of five-word shingles.  Banded MinHash
signatures propose pairs; their signatures are compared batch after batch and
a pair is dropped as soon as the posterior probability of reaching the
similarity falls below the chosen miss probability; what survives is confirmed
on the full shingle sets.

Large groups of copies never become all their pairs.  Equal texts are one
class with one representative.  Every document is first compared with a single
other, the pivot of most of its buckets, and confirmed links are joined into
components; members of a bucket that are then still apart are compared in bounded
piles, inside tasks that put out only the links which join components.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openbell.llm.batches import Scratch, WordRows, prepare, sized, slices
from openbell.llm.components import connected_components

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 32, 4
HASHES = 256                    # the first BANDS * BAND_ROWS values form the bands
BATCH = 32                      # signature values compared at a time
VALUE = "<u2"                   # a value keeps 16 bits, equal by chance once in 65,536
SIMILARITY_PERCENT = 75
MISS_PROBABILITY = 1e-5
PIVOT_TURNS = 2                 # turns with pivots before piles are compared
PILE = 512                      # documents compared with as many others at a time
PILE_SHINGLES = 1 << 20         # and about as many shingles of theirs
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of five words; a shorter
    document has its whole word sequence as the only one."""
    width = min(SHINGLE_WORDS, len(hashes))
    if not width:
        return np.empty(0, np.uint64)
    out = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        out = (out ^ hashes[k:len(hashes) - width + 1 + k]) * _MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def _permutations() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(75)
    return (rng.integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1),
            rng.integers(0, 1 << 63, HASHES, np.uint64))


def signature(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """For each hash function the smallest value over all shingles."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1024):
        part = shingles[start:start + 1024, None] * factors + shifts
        np.minimum(least, part.min(axis=0), out=least)
    # The low bits: the high ones of a minimum shrink as texts grow.
    return (least & np.uint64(0xFFFF)).astype(VALUE)


def _sketch(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words, (factors, shifts) = WordRows(_word_hashes), _permutations()
    for part in slices(parts, "text"):
        texts = [(text or b"").lower().split() for text in part.column("text").to_pylist()]
        rows, numbers = words.of(texts)
        sets = [shingle_set(rows[n]) for n in numbers]
        yield pa.RecordBatch.from_arrays([
            part.column("doc_id"),
            pa.array([xxhash.xxh3_128_digest(b" ".join(t)) for t in texts], pa.binary()),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([signature(s, factors, shifts).tobytes() if len(s) else None for s in sets],
                     pa.binary())], ["doc_id", "words", "n_shingles", "signature"])


def _sets(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = WordRows(_word_hashes)
    for part in slices(parts, "text"):
        rows, numbers = words.of([(t or b"").lower().split() for t in part.column("text").to_pylist()])
        yield pa.RecordBatch.from_arrays([
            part.column("doc_id"),
            pa.array([shingle_set(rows[n]).tobytes() for n in numbers], pa.binary())],
            ["doc_id", "shingles"])


def least_matches(similarity: float, miss: float) -> list[int]:
    """After each batch of signature values, the fewest matches at which a
    pair stays: with a uniform prior, the posterior of the similarity after m
    matches in n is Beta(m + 1, n - m + 1), and its mass from ``similarity``
    on must be at least ``miss``."""
    bounds = []
    for n in range(BATCH, HASHES + 1, BATCH):
        mass = 0.0
        for m in range(n + 1):
            mass += comb(n + 1, m) * similarity ** m * (1 - similarity) ** (n + 1 - m)
            if mass >= miss:
                bounds.append(m)
                break
    return bounds


def _survivors(left: np.ndarray, right: np.ndarray, bounds: list[int]) -> np.ndarray:
    """Which rows of two signature tables may be similar."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
    for k, bound in enumerate(bounds):
        span = slice(k * BATCH, (k + 1) * BATCH)
        matches[alive] += (left[alive, span] == right[alive, span]).sum(axis=1)
        alive = alive[matches[alive] >= bound]
    return alive


def _prune(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bounds = least_matches(SIMILARITY_PERCENT / 100, MISS_PROBABILITY)
    for part in slices(parts, "left"):
        left, right = (np.frombuffer(b"".join(part.column(c).to_pylist()), VALUE).reshape(-1, HASHES)
                       for c in ("left", "right"))
        kept = pa.array(_survivors(left, right, bounds))
        yield pa.RecordBatch.from_arrays([part.column("a").take(kept), part.column("b").take(kept)], ["a", "b"])


def _pile(members: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Ids, components, signatures, band values and shingles of one pile."""
    ids, roots, signatures, shingles = members.values.flatten()
    table = np.frombuffer(b"".join(signatures.to_pylist()), VALUE).reshape(-1, HASHES)
    bands = np.ascontiguousarray(table[:, :BANDS * BAND_ROWS]).view(f"<u{2 * BAND_ROWS}")
    return ids.to_numpy(), roots.to_numpy(), table, bands, shingles.to_pylist()


def _close_pairs(part: pa.RecordBatch, row: int, bounds: list[int]) -> Iterator[tuple]:
    """The pairs of two piles of one bucket that may be similar, as positions.
    A pair that shares several buckets is compared in the first of them only."""
    band, same = part.column("band")[row].as_py(), part.column("same")[row].as_py()
    left, right = _pile(part.column("left")[row]), _pile(part.column("right")[row])
    (ids, roots, table, bands, _), (ids2, roots2, table2, bands2, _) = left, right
    for start in range(0, len(ids), 64):
        rows = slice(start, start + 64)
        apart = roots[rows, None] != roots2
        if same:
            apart &= ids[rows, None] < ids2
        for earlier in range(band):
            apart &= bands[rows, None, earlier] != bands2[:, earlier]
        x, y = np.nonzero(apart)
        alive = _survivors(table[x + start], table2[y], bounds)
        yield left, right, x[alive] + start, y[alive]


def _close_ids(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of all such pairs, with the bucket in which they are compared."""
    bounds = least_matches(SIMILARITY_PERCENT / 100, MISS_PROBABILITY)
    for part in parts:
        for row in range(part.num_rows):
            found = np.unique(np.concatenate([np.concatenate([left[0][x], right[0][y]])
                                              for left, right, x, y in _close_pairs(part, row, bounds)]))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(found), part.column("bucket")[row].as_py(), np.int64)), pa.array(found)],
                ["bucket", "doc_id"])


def _link_piles(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links confirmed on the full shingle sets.  A pair whose components a
    link found here has already joined needs none."""
    bounds = least_matches(SIMILARITY_PERCENT / 100, MISS_PROBABILITY)
    for part in parts:
        for row in range(part.num_rows):
            above: dict[int, int] = {}

            def top(root: int) -> int:
                while root in above:
                    root = above[root]
                return root

            sets: dict[int, frozenset] = {}
            links = []
            for left, right, x, y in _close_pairs(part, row, bounds):
                for i, j in zip(x.tolist(), y.tolist()):
                    a, b = top(int(left[1][i])), top(int(right[1][j]))
                    if a == b:
                        continue
                    ends = []
                    for side, k in ((left, i), (right, j)):
                        own = int(side[0][k])
                        if own not in sets:
                            sets[own] = frozenset(np.frombuffer(side[4][k], np.uint64).tolist())
                        ends.append(sets[own])
                    common = len(ends[0] & ends[1])
                    if 100 * common >= SIMILARITY_PERCENT * (len(ends[0]) + len(ends[1]) - common):
                        above[a] = b
                        links.append((int(left[0][i]), int(right[0][j])))
            yield pa.RecordBatch.from_arrays(
                [pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], ["a", "b"])


def _confirm(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = WordRows(_word_hashes)
    for batch in slices(parts, "left"):
        for part in slices([batch], "right"):
            sides = []
            for side in ("left", "right"):
                rows, numbers = words.of([(t or b"").lower().split() for t in part.column(side).to_pylist()])
                sides.append([shingle_set(rows[n]) for n in numbers])
            keep = []
            for left, right in zip(*sides):
                both = len(left) + len(right)
                common = both - len(np.unique(np.concatenate([left, right])))
                keep.append(100 * common >= SIMILARITY_PERCENT * (both - common))
            mask = pa.array(keep, pa.bool_())
            yield pa.RecordBatch.from_arrays([part.column("a").filter(mask), part.column("b").filter(mask)],
                                             ["a", "b"])


def _attach(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Add the values of both documents to written pairs, of which each document
    ``a`` has one."""
    left = values.select(F.col("doc_id").alias("a"), F.col(column).alias("left")).join(sized(pairs), "a")
    right = values.select(F.col("doc_id").alias("b"), F.col(column).alias("right"))
    return left.join(right.join(sized(pairs.select("b").distinct()), "b", "left_semi"), "b").select("a", "b", "left", "right")


def _rooted(ids: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Add the component ``root`` of ``column``; an unlinked id is its own."""
    named = roots.select(F.col("id").alias(column), "root")
    return ids.join(named, column, "left").withColumn("root", F.coalesce("root", column))


def _pivot_pairs(placed: DataFrame, turn: int) -> DataFrame:
    """For each document the pivot it shares most buckets with, if that is in
    another component; every turn has other pivots."""
    mark = F.xxhash64("doc_id", F.lit(turn))
    pivots = placed.groupBy("bucket").agg(F.min(F.struct(mark, "doc_id", "root")).alias("pivot"))
    shared = (placed.join(pivots, "bucket").groupBy("doc_id", "root", "pivot").agg(F.count("*").alias("n")))
    best = shared.groupBy("doc_id", "root").agg(F.max(F.struct("n", "pivot")).alias("best"))
    return best.where("root <> best.pivot.root").select(F.col("doc_id").alias("a"), F.col("best.pivot.doc_id").alias("b"))


def _open_piles(placed: DataFrame, values: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs of piles that hold, between them, every pair of a bucket that is
    in different components.

    A component with many members in a bucket has piles of its own, which are
    compared with the others' but not with each other.
    """
    parts = placed.groupBy("bucket", "root").agg(
        F.greatest(F.count("*") / PILE, F.sum("n_shingles") / PILE_SHINGLES).alias("n"))
    whole = parts.groupBy("bucket").agg(
        F.sum(F.when(F.col("n") <= 1, F.col("n"))).alias("mixed"), F.count("*").alias("roots")).where("roots > 1")
    sizes = parts.join(whole, "bucket").select(
        "bucket", "root", F.when(F.col("n") > 1, F.col("root")).alias("own"),
        F.ceil(F.when(F.col("n") > 1, F.col("n")).otherwise(F.col("mixed"))).alias("piles"))
    piles = scratch.written(
        placed.drop("n_shingles").join(sizes, ["bucket", "root"]).join(values, "doc_id")
        .groupBy("bucket", "band", "own", F.pmod(F.xxhash64("doc_id"), "piles").alias("pile"))
        .agg(F.collect_list(F.struct("doc_id", "root", "signature", "shingles")).alias("members")), "piles")
    name = F.concat_ws(":", "own", "pile")
    left = piles.select("bucket", "band", F.col("own").alias("x"), name.alias("p"), F.col("members").alias("left"))
    right = piles.select("bucket", F.col("own").alias("y"), name.alias("q"), F.col("members").alias("right"))
    return (left.join(right, "bucket").where("p <= q and (x is null or y is null or x <> y)")
            .select("bucket", "band", (F.col("p") == F.col("q")).alias("same"), "left", "right"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents that are linked, directly or through others.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, n_shingles, component_id, kept`` for every row: the size of the
    shingle set, the smallest doc_id reachable through links, and whether that
    is the row's own.  Texts that are null or hold no word have no shingles
    and no links; a null doc_id links to nothing and is kept.  Rows that
    repeat a doc_id are each judged by their text.  An empty table gives an
    empty result.
    """
    prepare(documents.sparkSession, __name__)
    scratch = Scratch(documents.sparkSession)
    docs = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    sketches = scratch.written(docs.mapInArrow(
        _sketch, "doc_id long, words binary, n_shingles long, signature binary"), "sketches")
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = scratch.written(usable.groupBy("words").agg(F.min("doc_id").alias("first")), "classes")
    firsts = scratch.written(
        usable.join(classes.select("words", F.col("first").alias("doc_id")), ["words", "doc_id"], "left_semi")
        .select("doc_id", "n_shingles", "signature").distinct(), "signatures")
    # The result needs no signatures, so they go when the groups are known.
    named = scratch.written(sketches.select("doc_id", "words", "n_shingles"), "named")
    scratch.remove("sketches")

    width = 2 * BAND_ROWS
    bucketed = firsts.select("doc_id", "n_shingles", F.posexplode(F.array(*[
        F.xxhash64(F.lit(band), F.substring("signature", band * width + 1, width))
        for band in range(BANDS)])).alias("band", "bucket"))
    shared = scratch.written(bucketed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket"), "shared")
    members = scratch.written(bucketed.join(sized(shared), "bucket", "left_semi"), "buckets")
    links = members.sparkSession.createDataFrame([], "a long, b long")
    joined = links.select(F.col("a").alias("id"), F.col("b").alias("root"))
    for turn in range(PIVOT_TURNS):
        pairs = scratch.written(_pivot_pairs(_rooted(members, "doc_id", joined), turn), "pairs")
        likely = scratch.written(_attach(pairs, firsts, "signature").mapInArrow(_prune, "a long, b long"), "likely")
        links = links.union(scratch.written(_attach(likely, docs, "text").mapInArrow(_confirm, "a long, b long"),
                                            f"links-{turn}"))
        joined = connected_components(links, scratch)
    scratch.remove("pairs", "likely", "shared")
    placed = _rooted(members, "doc_id", joined)
    piles = _open_piles(placed, firsts.withColumn("shingles", F.lit(None).cast("binary")), scratch)
    close = scratch.written(piles.mapInArrow(_close_ids, "bucket long, doc_id long").distinct(), "close")
    sets = scratch.written(docs.join(sized(close.select("doc_id").distinct()), "doc_id", "left_semi")
                           .mapInArrow(_sets, "doc_id long, shingles binary"), "shingles")
    piles = _open_piles(placed.join(close, ["bucket", "doc_id"], "left_semi"), firsts.join(sets, "doc_id"), scratch)
    links = links.union(scratch.written(piles.mapInArrow(_link_piles, "a long, b long"), "links"))
    joined = connected_components(links, scratch)
    scratch.remove("signatures", "buckets", "piles", "close", "shingles")
    groups = (classes.join(joined, classes["first"] == joined["id"], "left")
              .select("words", F.coalesce("root", "first").alias("component")))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return (named.join(groups, "words", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
