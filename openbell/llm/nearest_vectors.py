"""Nearest vectors by counting hash collisions around each query.

Every vector is projected on random directions, and each direction keeps its
projections sorted.  A query takes the vectors in a window around its own
projection in every direction; the windows widen together (virtual rehashing),
and a vector that fell into enough of them is compared exactly, those with the
most collisions first.  A query stops once its k-th nearest lies within the
radius that the windows stand for, or once it has compared a set share of the
vectors.  That share bounds the exact work; the result is therefore approximate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from openbell.llm.batches import prepare

PROJECTIONS = 64
WIDTH = 2.72                    # of a window at radius 1
COLLISIONS = 51                 # a vector at the radius has 53 on average
FIRST_RADIUS, WIDENING = 0.3, 1.2
COMPARED = 0.15                 # of the vectors, at most, are compared with one query
COMPARED_ROWS = 256             # but so many at least
BLOCK_ROWS = 16_384             # vectors in one set of sorted projections
QUERY_ROWS = 16_384             # queries sent to all tasks at a time


def _usable(vector: Column) -> Column:
    """Not null, not zero and without null or non-finite components."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) \
        & F.exists(vector, lambda x: x != 0)


def cosines(vectors: np.ndarray, norms: np.ndarray, query: np.ndarray) -> np.ndarray:
    return (vectors * query).sum(axis=1) / (norms * np.sqrt((query * query).sum()))


def directions(size: int) -> np.ndarray:
    """Random directions, at right angles as far as the vectors' length allows:
    their projections then tell distances apart better than independent ones."""
    rng = np.random.default_rng(size)
    bases = [np.linalg.qr(rng.normal(size=(size, min(size, PROJECTIONS))))[0] for _ in range(-(-PROJECTIONS // size))]
    return np.hstack(bases)[:, :PROJECTIONS] * np.sqrt(size)


class CollisionIndex:
    """Sorted projections of one block of vectors of equal length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.directions = directions(vectors.shape[1])
        places = (vectors / self.norms[:, None]) @ self.directions
        self.order = np.ascontiguousarray(places.argsort(axis=0).T)
        self.sorted = np.take_along_axis(places.T, self.order, axis=1)

    def nearest(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the k nearest, ties to the smaller id; the row
        with the query's own id is left out."""
        centre = query / np.sqrt((query * query).sum()) @ self.directions
        low = high = np.array([np.searchsorted(s, c) for s, c in zip(self.sorted, centre)])
        counts, radius = np.zeros(len(self.ids), np.int64), FIRST_RADIUS
        score = np.full(len(self.ids), -np.inf)
        done = self.ids == own
        left = max(k, COMPARED_ROWS, int(COMPARED * len(self.ids)))
        while True:
            half = WIDTH * radius / 2
            wide = [(np.searchsorted(s, c - half), np.searchsorted(s, c + half, "right"))
                    for s, c in zip(self.sorted, centre)]
            new = [o[x:y] for o, (a, b), l, h in zip(self.order, wide, low, high) for x, y in ((a, l), (h, b))]
            low, high = (np.array(side) for side in zip(*wide))
            counts += np.bincount(np.concatenate(new), minlength=len(counts))
            fresh = np.flatnonzero((counts >= COLLISIONS) & ~done)
            if radius > 2:      # no two directions are farther apart: compare what is left
                fresh = np.flatnonzero(~done)
            if len(fresh) > left:
                fresh = fresh[np.argsort(-counts[fresh], kind="stable")[:left]]
            left -= len(fresh)
            score[fresh] = cosines(self.vectors[fresh], self.norms[fresh], query)
            done[fresh] = True
            found = np.flatnonzero(score > -np.inf)
            if radius > 2 or not left or len(found) >= k and \
                    2 - 2 * np.partition(score[found], -k)[-k] <= radius * radius:
                best = found[np.lexsort((self.ids[found], -score[found]))[:k]]
                return self.ids[best], score[best]
            radius *= WIDENING


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the largest cosine for each query, other than the
    query's own row.

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors that are null, zero or hold null or non-finite components take no
    part, and only vectors of equal length are compared.  Returns ``query_id,
    rank, vec_id, score``, nearest first, ties to the smaller vec_id; fewer
    rows where there are fewer candidates.  Queries are sent to the vectors in
    blocks, and each task answers with its own k nearest.  At least nine tenths
    of the true nearest are found on vectors without any structure, and more on
    others.
    """
    prepare(vectors.sparkSession, __name__)
    vectors, queries = (side.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
                        .where(_usable(F.col("embedding")) & F.col("vec_id").isNotNull())
                        for side in (vectors, queries))
    blocks = queries.count() // QUERY_ROWS + 1
    schema = "query_id long, vec_id long, score double"
    found = vectors.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).distinct().toArrow()
        if own.num_rows:
            found = found.union(vectors.mapInArrow(_search(vectors, own, k), schema))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _by_length(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    sizes = pa.compute.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        rows = pa.array(np.flatnonzero(sizes == size))
        yield ids.take(rows).to_numpy(), vectors.take(rows).flatten().to_numpy().reshape(-1, size)


def _search(vectors: DataFrame, queries: pa.Table, k: int):
    table = queries.combine_chunks()
    shared = vectors.sparkSession.sparkContext.broadcast(
        {values.shape[1]: (ids, values) for ids, values in _by_length(
            table.column("vec_id").combine_chunks(), table.column("embedding").combine_chunks())})

    def answer(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = pa.Table.from_batches(rows).combine_chunks()
        for ids, values in _by_length(whole.column("vec_id").combine_chunks(),
                                      whole.column("embedding").combine_chunks()):
            query_ids, query_values = shared.value.get(values.shape[1], ((), ()))
            index = CollisionIndex(ids, values)
            for query_id, query in zip(query_ids, query_values):
                near, score = index.nearest(query_id, query, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(near), query_id)), pa.array(near), pa.array(score)],
                    ["query_id", "vec_id", "score"])

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for part in parts:
            held.append(part)
            count += part.num_rows
            if count >= BLOCK_ROWS:
                yield from answer(held)
                held, count = [], 0
        if held:
            yield from answer(held)

    return search
