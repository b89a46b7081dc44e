"""Streaming parse of the broker callback log.

Each micro-batch is parsed with the batch operators; typed events and
quarantined messages are appended keyed by ``msg_id``, so a replay is
dropped however late it arrives (the stored table is the dedup state, not
an unbounded in-memory set) and a replayed batch appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from openbell.operators import broker as bk
from openbell.sources.tables import BROKER_MESSAGES
from openbell.streaming.tables import append_new_keys

_TYPES = {"bigint": T.LongType(), "string": T.StringType(), "double": T.DoubleType(),
          "int": T.IntegerType()}

EVENTS = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    *[T.StructField(name, _TYPES[typ]) for name, typ in bk.EVENT_COLUMNS],
])

QUARANTINE = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("body", T.StringType()),
])


def parse_batch(batch: DataFrame, events_path: str, quarantine_path: str) -> None:
    """Parse one batch once and append its new events and rejects."""
    classified = bk.classify_messages(batch).persist()
    try:
        append_new_keys(bk.events_of(classified), events_path, ["msg_id"], EVENTS,
                        range_col="msg_id")
        append_new_keys(bk.quarantine_of(classified), quarantine_path, ["msg_id"], QUARANTINE,
                        range_col="msg_id")
    finally:
        classified.unpersist()


def start_broker_stream(spark: SparkSession, landing_dir: str, events_path: str,
                        quarantine_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the log parse over Parquet message files landing in ``landing_dir``."""
    reader = spark.readStream.schema(BROKER_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    messages = reader.parquet(landing_dir)

    def each(batch: DataFrame, _batch_id: int) -> None:
        parse_batch(batch, events_path, quarantine_path)

    return (messages.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
