"""Connected components of a link table, as alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openbell.llm.batches import Scratch


def connected_components(links: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Map every linked id to the smallest id it can reach.

    ``links`` has two long columns, ``a`` and ``b``.  Returns ``(id, root)``
    for every id in a link other than the roots themselves.  Each pass joins
    every id's neighbours to the smallest of them, so chains shorten
    geometrically; ids with many links are pre-aggregated before the shuffle.
    Links to itself and null ids are ignored; an empty table gives no rows.  The
    result is a written table of ``scratch``, named ``components``.
    """
    scratch = scratch or Scratch(links.sparkSession)
    edges = scratch.written(links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root"))
                    .where("id > root").distinct(), "components")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges
        seen = state
        both = edges.union(edges.select("root", "id"))
        least = both.groupBy("id").agg(F.min("root").alias("least"))
        wide = (edges.select(F.col("root").alias("id"), F.col("id").alias("other"))
                .join(least, "id")
                .select(F.col("other").alias("id"), F.least("id", "least").alias("root")).distinct())
        least = wide.groupBy("id").agg(F.min("root").alias("least"))
        edges = scratch.written(
            wide.join(least, "id").where("root <> least")
            .select(F.col("root").alias("id"), F.col("least").alias("root"))
            .union(least).distinct(), "components")
