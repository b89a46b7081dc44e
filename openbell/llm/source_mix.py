"""A training mix that takes each source in a given share, evenly interleaved.

Every source gets a target in words.  Its documents, in shuffled order, form a
line of words that is cut into equal blocks; where the target exceeds the source,
the line starts again.  A schedule of slots decides which source comes next: slot
j stands at the fractional part of j times the golden ratio, a sequence that
fills every interval in proportion to its width, and takes the source whose
interval of cumulative targets holds that point.  The n-th slot of a source takes
its n-th block.

Only DataFrame functions are used.  Running sums and ranks over a source, which
may hold a third of all rows, are taken in two steps: about the square root of
all rows are summed to as many groups, and then each group by itself.
"""

from __future__ import annotations

from math import ceil, isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from openbell.llm.batches import ROW, numbered, sized, written

WEIGHTS = (5.0, 2.0, 1.0)       # of the sources in order of their names, repeating
SHARE = 1.5                     # words of the mix per word of the corpus
MOST_REPEATS = 2                # times that the mix takes a document at most
BLOCK_WORDS = 1024
WORD = r"[^\x20\x09-\x0D]+"
# The golden ratio's fraction in units of 1 / STEPS; the product of two such
# numbers still fits a long.
STEPS = 1 << 31
GOLDEN = 1_327_217_885
CELLS = 1 << 12                 # equal parts of the unit interval, to look sources up by


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_REPEATS) -> DataFrame:
    """Add each source's ``target`` in words.

    ``sources`` has a row for each ``source`` with its ``source_size``.  Targets
    are in proportion to the weights and sum to ``share`` of all words, but none
    exceeds ``most`` times its source; the excess goes to the others by weight.
    So sources run out in the order of size to weight, and from some source on
    all get their weight times one level.  The windows are over one row a source.
    """
    name, everything = F.col("source").asc_nulls_last(), Window.partitionBy()
    turn = (F.row_number().over(Window.orderBy(name)) - 1) % len(weights)
    rows = sources.select("*", (F.col("source_size") * float(most)).alias("_limit"),
                          F.get(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("_weight"))
    before = Window.orderBy(F.col("_limit") / F.col("_weight"), name).rowsBetween(Window.unboundedPreceding, -1)
    used, gone = (F.coalesce(F.sum(column).over(before), F.lit(0.0)) for column in ("_limit", "_weight"))
    level = ((F.sum("source_size").over(everything) * float(share) - used)
             / (F.sum("_weight").over(everything) - gone))
    rows = rows.withColumn("_level", level)
    common = F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_limit"), F.col("_level"))).over(everything)
    return (rows.withColumn("target", F.least("_limit", F.coalesce(common * F.col("_weight"), "_limit")))
            .drop("_limit", "_weight", "_level"))


def _whole(value: Column, by: int | Column) -> Column:
    """Whole-number quotient of non-negative longs."""
    return ((value - value % by) / by).cast("long")


def _earlier(rows: DataFrame, value: str) -> DataFrame:
    """For every group of a source, the sum of ``value`` over its earlier groups."""
    sums = rows.groupBy("source_id", "group").agg(F.sum(value).alias("_sum"))
    upto = F.sum("_sum").over(Window.partitionBy("source_id").orderBy("group"))
    return sums.select("source_id", "group", (upto - F.col("_sum")).alias("earlier"))


def schedule(sources: DataFrame, slots: int) -> DataFrame:
    """``source_id, block, slot``: which block each of the slots takes.

    ``sources`` has ``source_id`` and ``target``; a source's blocks count from 0.
    """
    upto = F.sum("target").over(Window.orderBy("source_id")) / F.sum("target").over(Window.partitionBy())
    bounds = sources.where("target > 0").select("source_id", upto.alias("end"))
    bounds = bounds.withColumn("begin", F.lag("end", 1, 0.0).over(Window.orderBy("end")))
    cells = written(bounds.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("begin") * CELLS), F.floor(F.col("end") * CELLS)))), "cells")
    point = (F.col("id") % STEPS * GOLDEN % STEPS) / STEPS
    points = sources.sparkSession.range(slots).select(
        F.col("id").alias("slot"), _whole(F.col("id"), isqrt(slots) + 1).alias("group"),
        point.alias("point"), F.floor(point * CELLS).alias("cell"))
    taken = (points.join(sized(cells), "cell").where("begin <= point and point < end")
             .select("source_id", "group", "slot", F.lit(1).alias("one")))
    rank = F.row_number().over(Window.partitionBy("source_id", "group").orderBy("slot")) - 1
    return (taken.withColumn("rank", rank).join(_earlier(taken, "one"), ["source_id", "group"])
            .select("source_id", (F.col("earlier") + F.col("rank")).alias("block"), "slot"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                most: int = MOST_REPEATS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Lay out a mix of all documents.

    Needs ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns a row for every stretch of a document in the mix: ``doc_id, source,
    size, source_size, target``, the ``slot`` and ``place`` it has there and its
    number of ``words``; ``_row`` tells rows with a repeated doc_id apart.  Sizes
    count the words between ASCII white space.  Stretches in the order of slot
    and place are the mix.  A document that is left out, as one without words
    is, has one row with no words and a null slot.  Rows without a source form
    the last source.  Every source gives exactly its target, rounded to words.
    An empty table gives an empty result.  The order follows from ids and sizes,
    so reruns agree.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    docs = numbered(written(documents.select("doc_id", "source", size.alias("size")), "sizes"))
    totals = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"))
    sources = written(source_targets(totals, weights, share, most).withColumns({
        "source_id": F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())),
        "_words": F.round("target").cast("long")}), "sources")
    slots = sources.agg(F.sum(F.ceil(F.col("_words") / block_words))).first()[0] or 0

    # A group holds the documents whose marks lie in one part of all marks.
    mark = F.pmod(F.xxhash64("doc_id", "size"), F.lit(STEPS))
    parts = F.ceil(F.sqrt("_rows"))
    marked = (docs.join(sized(sources).withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("_mark", mark).withColumn("group", F.floor(F.col("_mark") * parts / STEPS)))
    upto = F.sum("size").over(Window.partitionBy("source_id", "group").orderBy("_mark", "doc_id", "size", ROW)
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lined = (marked.withColumn("_upto", upto).join(_earlier(marked, "size"), ["source_id", "group"])
             .withColumn("_start", F.col("earlier") + F.col("_upto") - F.col("size")))

    # The line starts again at the source's end, and stops at its target.
    turns = lined.withColumn("_turn", F.explode(F.sequence(F.lit(0), F.lit(most - 1)))).withColumn(
        "_from", F.col("_start") + F.col("_turn") * F.col("source_size")).withColumn(
        "_to", F.least(F.col("_from") + F.col("size"), "_words"))
    inside = F.col("_to") > F.col("_from")
    blocks = F.when(inside, F.sequence(_whole(F.col("_from"), block_words), _whole(F.col("_to") - 1, block_words)))
    pieces = turns.where(inside | (F.col("_turn") == 0)).withColumn("block", F.explode_outer(blocks))
    begin = F.greatest("_from", F.col("block") * block_words)
    words = F.least("_to", (F.col("block") + 1) * block_words) - begin
    # The schedule may miss the last few blocks of a source by chance; they close the mix.
    slot = F.when(F.col("block").isNotNull(), F.coalesce("slot", F.lit(slots)))
    return pieces.join(schedule(sources, slots), ["source_id", "block"], "left").select(
        ROW, "doc_id", "source", "size", "source_size", "target", slot.alias("slot"),
        F.when(F.col("block").isNotNull(), begin).alias("place"),
        F.when(F.col("block").isNotNull(), words).otherwise(0).alias("words"))
