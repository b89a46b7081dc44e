"""Streaming price ingest: bars landing in a folder become opening prices.

Every micro-batch is validated against the registry and the trading
calendar; rejected bars go to the quarantine table, and the first-landed
valid bar of each new (date, company) is appended to the price table.  Keys
already stored are skipped, so a new key is accepted however late its first
valid bar lands, a later bar never rewrites a stored price, and a batch
replayed after a failure appends nothing.  Batches must arrive in landing
order, as a landing folder fills.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from openbell.operators import ingest as ing
from openbell.sources.tables import BARS
from openbell.streaming.tables import append_new_keys

PRICE_TABLE = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("company", T.StringType()),
    T.StructField("open", T.DecimalType(15, 2)),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("bar_id", T.LongType()),
])

QUARANTINE_TABLE = T.StructType([
    T.StructField("bar_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("company", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])


def ingest_batch(batch: DataFrame, companies: DataFrame, holidays: DataFrame,
                 price_path: str, quarantine_path: str) -> None:
    """Validate one batch of bars and append its new prices and rejects."""
    classified = ing.classify_bars(batch, companies, holidays).persist()
    try:
        rejects = (classified.where(F.col("reason").isNotNull())
                   .dropDuplicates(["bar_id"])
                   .select("bar_id", "date", "company", "landed_at", "reason"))
        append_new_keys(rejects, quarantine_path, ["bar_id"], QUARANTINE_TABLE,
                        range_col="bar_id")
        winners = ing.first_landed(classified.where(F.col("reason").isNull()))
        append_new_keys(winners, price_path, ["date", "company"], PRICE_TABLE,
                        range_col="date")
    finally:
        classified.unpersist()


def start_price_ingest(spark: SparkSession, landing_dir: str, companies: Callable[[], DataFrame],
                       holidays: Callable[[], DataFrame], price_path: str, quarantine_path: str,
                       checkpoint: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream over Parquet bars landing in ``landing_dir``.

    ``companies`` and ``holidays`` are called for every batch and read their
    table anew, so a company listed while the stream runs is accepted from its
    next batch on.
    """
    reader = spark.readStream.schema(BARS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    bars = reader.parquet(landing_dir)

    def each(batch: DataFrame, _batch_id: int) -> None:
        ingest_batch(batch, companies().select("short_name"), holidays().select("day"),
                     price_path, quarantine_path)

    writer = bars.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()
