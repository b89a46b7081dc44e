"""Moving documents from old shards to new ones with the fewest bytes moved.

The old shards' sizes and the new shards' capacities form a transport problem
that minimum-cost flow solves; staying in place costs nothing.  Each old shard
is then cut into as many runs of documents as it has flows.  Only sizes of
blocks of documents reach the driver, and only shards that change are written.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from openbell.llm.batches import ROW, numbered, prepare, sized, written
from openbell.session import fresh_location

BLOCK_ROWS = 50_000             # documents that are ordered together, about


def least_cost_flow(supply: list[int], capacity: list[int], cost: np.ndarray) -> np.ndarray:
    """Amounts from each source to each target with the least total cost, by
    successive shortest paths.  The capacities must cover the supply."""
    left, room = np.array(supply, np.int64), np.array(capacity, np.int64)
    flow = np.zeros(cost.shape, np.int64)
    while left.any():
        near, far = np.where(left > 0, 0.0, np.inf), np.full(len(room), np.inf)
        back, origin = np.full(len(left), -1), np.full(len(room), -1)
        while True:             # cheaper ways to targets, then back to sources by undoing a flow
            ways = near[:, None] + cost
            better = ways.min(axis=0) < far - 1e-9
            far[better], origin[better] = ways.min(axis=0)[better], ways.argmin(axis=0)[better]
            undo = np.where(flow > 0, far - cost, np.inf)
            better = undo.min(axis=1) < near - 1e-9
            if not better.any():
                break
            near[better], back[better] = undo.min(axis=1)[better], undo.argmin(axis=1)[better]
        target = int(np.where(room > 0, far, np.inf).argmin())
        path, at = [], target
        while at >= 0:
            source = int(origin[at])
            path.append((source, at))
            at = int(back[source])
        amount = min([room[target], left[path[-1][0]],
                      *(flow[source, back[source]] for source, _ in path[:-1])])
        for source, at in path:
            flow[source, at] += amount
            if back[source] >= 0:
                flow[source, back[source]] -= amount
        room[target] -= amount
        left[path[-1][0]] -= amount
    return flow


def _measured() -> list[Column]:
    """A document's id, size and checksum."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return [F.col("doc_id"), (F.length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")]


def reshard(documents: DataFrame, shards: int) -> DataFrame:
    """Move documents to new shards so that all shards have nearly the same
    bytes and as few bytes as possible leave their old shard.

    Needs ``doc_id``, ``text`` and ``shard``, the old shard from 0; other
    columns move along.  A document's size is its text's UTF-8 bytes plus 8
    for its id; a null text has none.  The shards that change are written to
    the shared folder.  Returns ``doc_id, size, text_crc32, old_shard, shard,
    slot`` for every row as it lies in its shard's files, slots counting from 0
    in each shard.  An empty table gives an empty result.
    """
    rows = numbered(documents)
    placed = written(place_documents(rows, shards), "places")
    path = fresh_location(documents.sparkSession, "shards")
    changed = write_changed_shards(rows, placed, path)
    schema = T.StructType([rows.schema["doc_id"], rows.schema["text"], *(
        placed.schema[name] for name in ("old_shard", "shard", "slot"))])
    moved = documents.sparkSession.read.schema(schema).parquet(path)
    return (moved.select(*_measured(), "old_shard", "shard", "slot")
            .unionByName(placed.where(~F.col("shard").isin(changed)).drop(ROW)))


def place_documents(rows: DataFrame, shards: int) -> DataFrame:
    """The new shard and slot of every one of the ``numbered`` documents, with
    its number and measures but without its text."""
    prepare(rows.sparkSession, __name__)
    rows = written(rows.select(ROW, *_measured(), F.col("shard").cast("int").alias("old_shard")), "sizes")
    counts = rows.groupBy("old_shard").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    blocked = written(rows.join(F.broadcast(counts), "old_shard").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), "blocks")).drop("blocks"), "blocks")
    blocks = (blocked.groupBy("old_shard", "block").agg(F.sum("size").alias("size"))
              .orderBy("old_shard", "block").toPandas())
    old = blocks.groupby("old_shard")["size"].sum()
    total = int(old.sum())
    capacity = [total * (k + 1) // shards - total * k // shards for k in range(shards)]
    cost = np.array([[float(k != shard) for k in range(shards)] for shard in old.index]).reshape(-1, shards)
    flow = least_cost_flow(old.tolist(), capacity, cost)
    # The shards' bytes in one line, in the order of shards, blocks and
    # documents: each flow is a run in it, and so is each block.
    ends = flow.ravel().cumsum()
    runs = np.flatnonzero(flow.ravel())
    starts = dict(zip(zip(blocks["old_shard"], blocks["block"]), blocks["size"].cumsum() - blocks["size"]))
    shared = rows.sparkSession.sparkContext.broadcast((ends[runs], runs % shards, starts))

    @F.pandas_udf("int")
    def place(old_shard: pd.Series, block: pd.Series, middle: pd.Series) -> pd.Series:
        ends, targets, starts = shared.value
        at = middle.to_numpy() + np.array([starts[key] for key in zip(old_shard, block)])
        return pd.Series(targets[np.searchsorted(ends, at, "right")])

    order = Window.partitionBy("old_shard", "block").orderBy("doc_id", "size", "text_crc32", ROW)
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = written(blocked.withColumn("middle", before - F.ceil(F.col("size") / 2)).withColumn(
        "shard", place("old_shard", "block", "middle")), "placed")
    parts = placed.groupBy("shard", "old_shard", "block").agg(F.count("*").alias("n"))
    first = parts.select("shard", "old_shard", "block", (F.sum("n").over(
        Window.partitionBy("shard").orderBy("old_shard", "block")) - F.col("n")).alias("first"))
    rank = F.row_number().over(Window.partitionBy("shard", "old_shard", "block").orderBy("middle")) - 1
    return (placed.withColumn("rank", rank).join(first, ["shard", "old_shard", "block"])
            .select(ROW, "doc_id", "size", "text_crc32", "old_shard", "shard",
                    (F.col("first") + F.col("rank")).alias("slot")))


def write_changed_shards(rows: DataFrame, placed: DataFrame, path: str) -> list[int]:
    """Write the new content of every shard that gains or loses a document to
    ``path``, one folder a shard, and return their numbers; the other shards'
    files stay as they are.  Each of the ``numbered`` documents keeps its
    columns and gets ``old_shard`` and ``slot``, in place of any it had."""
    moved = placed.where("shard <> old_shard")
    changed = sorted(row[0] for row in moved.select(F.explode(F.array("shard", "old_shard"))).distinct().collect())
    places = placed.where(F.col("shard").isin(changed)).select(ROW, "old_shard", "shard", "slot")
    (rows.drop("old_shard", "shard", "slot").join(sized(places), ROW).drop(ROW)
     .write.partitionBy("shard").parquet(path))
    return changed
