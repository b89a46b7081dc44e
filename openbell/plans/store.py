"""Tables the jobs maintain, kept as Parquet folders under one root.

Every table has a key, and most writes are appends of the rows whose key is not
stored yet, so rerunning a job (or replaying a failed one) adds nothing.
Predictions and actions carry the name of their model, so those of different
models never mix.

Two tables also change: a new price sets the residual of its day's predictions,
and every run updates the state of each company.  They are kept in parts (the
predictions of a month, the state of a model).  A run writes the parts it changes
anew, beside the old ones, and then adds one row to the log of commits, which
names the new folders and how far the landed bars have been read.  Readers follow
the log, so a run that dies before that row has changed nothing that they see,
and the next run does its work.  Old folders stay until a retention rule removes
them.  The store expects one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from openbell.operators.forecast import STAND_IN
from openbell.sources.tables import LEDGER
from openbell.streaming.broker import EVENTS, QUARANTINE
from openbell.streaming.price_ingest import PRICE_TABLE, QUARANTINE_TABLE
from openbell.streaming.signals import OUTBOX
from openbell.streaming.tables import append_new_keys, ensure_table, folders_in

PREDICTIONS = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("company", T.StringType()),
    T.StructField("model_predicted", T.DecimalType(15, 2)),
    T.StructField("residual", T.DecimalType(15, 2)),
    T.StructField("as_of", T.DateType()),
])

ACTIONS = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("company", T.StringType()),
    T.StructField("boosted_prediction", T.DecimalType(15, 2)),
    T.StructField("action", T.StringType()),
    T.StructField("as_of", T.DateType()),
])

RUN_ORDERS = T.StructType([
    T.StructField("as_of", T.DateType()),
    T.StructField("company", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("holding_before", T.LongType()),
])

# Lines of delivered text files that are not a bar.
TEXT_QUARANTINE = T.StructType([
    T.StructField("format", T.StringType()),
    T.StructField("line", T.StringType()),
])

# What a daily run decided, from which its other rows follow.
DAILY_RESULTS = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("date", T.DateType()),
    T.StructField("company", T.StringType()),
    T.StructField("last_open", T.DecimalType(15, 2)),
    T.StructField("raw_forecast", T.DoubleType()),
    T.StructField("model_predicted", T.DecimalType(15, 2)),
    T.StructField("bias", T.DoubleType()),
    T.StructField("boosted_prediction", T.DecimalType(15, 2)),
    T.StructField("action", T.StringType()),
    T.StructField("holding", T.LongType()),
    T.StructField("quantity", T.LongType()),
])

# One row per company, see ``openbell.operators.state``.
STATE = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("n_prices", T.LongType()),
    T.StructField("recent", T.ArrayType(T.StructType([
        T.StructField("date", T.DateType()), T.StructField("open", T.DecimalType(15, 2))]))),
    T.StructField("residual_sum", T.DecimalType(25, 2)),
    T.StructField("residual_count", T.LongType()),
    T.StructField("holding", T.LongType()),
])

# One row for each run that changed parts: the folder of every part it wrote, the
# end of the landing range it read (in microseconds since 1970), and the day before which the state's holdings
# cover the ledgers.
COMMITS = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("parts", T.MapType(T.StringType(), T.StringType())),
    T.StructField("landed_until", T.LongType()),
    T.StructField("booked_until", T.DateType()),
])

FEATURES = T.StructType([
    T.StructField("as_of", T.DateType()),
    T.StructField("company", T.StringType()),
    T.StructField("x", T.ArrayType(T.FloatType())),
    T.StructField("lo", T.DoubleType()),
    T.StructField("hi", T.DoubleType()),
])

# Schema, key, and a column fixed by the key that rises as data arrives:
# an append reads the stored keys only within the incoming rows' range of it.
TABLES = {
    "prices": (PRICE_TABLE, ["date", "company"], "date"),
    "bar_quarantine": (QUARANTINE_TABLE, ["bar_id"], "bar_id"),
    "text_quarantine": (TEXT_QUARANTINE, ["format", "line"], None),
    "features": (FEATURES, ["as_of", "company"], "as_of"),
    "actions": (ACTIONS, ["model_name", "date", "company"], "date"),
    "order_outbox": (OUTBOX, ["order_key"], "as_of"),
    "daily_results": (DAILY_RESULTS, ["model_name", "as_of", "company"], "as_of"),
    "run_orders": (RUN_ORDERS, ["as_of", "company"], "as_of"),
    "buy_trades": (LEDGER, ["date", "company"], "date"),
    "sell_trades": (LEDGER, ["date", "company"], "date"),
    "broker_events": (EVENTS, ["msg_id"], "msg_id"),
    "broker_quarantine": (QUARANTINE, ["msg_id"], "msg_id"),
}

# Tables kept in parts: schema, key, and the SQL for the part of a row, which
# names a folder.
PARTED = {
    "predictions": (PREDICTIONS, ["model_name", "date", "company"], "date_format(date, 'yyyy-MM')"),
    "state": (STATE, ["model_name", "company"], "md5(model_name)"),
}


_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


class Committed(NamedTuple):
    """Where the store stands after its last commit."""

    number: int = 0
    parts: dict[str, str] = {}
    landed_until: dt.datetime | None = None
    booked_until: dt.date | None = None


class Store:
    """The maintained tables under ``root`` (a shared, durable folder)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """A stored table, or only some parts of one that is kept in parts."""
        if name in PARTED:
            schema = PARTED[name][0]
            folders = {key.split("/", 1)[1]: folder for key, folder in self.committed().parts.items()
                       if key.startswith(f"{name}/")}
            paths = [f"{self.path(name)}/{folder}/part={part}" for part, folder in sorted(folders.items())
                     if parts is None or part in parts]
            if not paths:
                return self.spark.createDataFrame([], schema)
            return self.spark.read.schema(schema).parquet(*paths)
        schema = TABLES[name][0]
        ensure_table(self.spark, self.path(name), schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def append(self, name: str, rows: DataFrame) -> None:
        """Append the rows whose key is new; ``rows`` holds one row per key."""
        if name in PARTED:
            self.commit(self.write_parts(name, self.with_new_keys(name, rows)))
            return
        schema, key, range_col = TABLES[name]
        append_new_keys(_shaped(rows, schema), self.path(name), key, schema, range_col=range_col)

    def with_new_keys(self, name: str, rows: DataFrame) -> DataFrame:
        """The stored parts that ``rows`` belong to, with the rows whose key is new."""
        schema, key, part = PARTED[name]
        touched = [row[0] for row in rows.select(F.expr(part)).distinct().collect()]  # months, or models
        old = self.read(name, touched)
        return old.unionByName(_shaped(rows, schema).join(old.select(*key), key, "left_anti"))

    def write_parts(self, name: str, rows: DataFrame) -> dict[str, str]:
        """Write whole parts beside the stored ones.  They count once the result,
        the folder of each part, is committed."""
        schema, _, part = PARTED[name]
        folder = uuid.uuid4().hex
        path = f"{self.path(name)}/{folder}"
        shaped = _shaped(rows, schema).withColumn("part", F.expr(part))
        shaped.repartition("part").write.partitionBy("part").parquet(path)
        return {f"{name}/{part.removeprefix('part=')}": folder for part in folders_in(self.spark, path)}

    def committed(self) -> Committed:
        """The newest folder of every part, and how far bars and ledgers are read.
        The log has a row for each run."""
        ensure_table(self.spark, self.path("commits"), COMMITS)
        rows = sorted(self.spark.read.schema(COMMITS).parquet(self.path("commits")).collect(),
                      key=lambda row: row.number)
        parts: dict[str, str] = {}
        landed = booked = None
        for row in rows:
            parts.update(row.parts)
            landed, booked = row.landed_until or landed, row.booked_until or booked
        return Committed(rows[-1].number if rows else 0, parts,
                         landed and _EPOCH + dt.timedelta(microseconds=landed), booked)

    def commit(self, parts: dict[str, str], landed_until: dt.datetime | None = None,
               booked_until: dt.date | None = None) -> None:
        """Make written parts the stored ones, all at once: the row is one file."""
        landed = landed_until and (landed_until - _EPOCH) // dt.timedelta(microseconds=1)
        row = (self.committed().number + 1, parts, landed, booked_until)
        (self.spark.createDataFrame([row], COMMITS).coalesce(1)
         .write.mode("append").parquet(self.path("commits")))

    def seed_ledgers(self, buys: DataFrame, sells: DataFrame) -> None:
        """Start the maintained ledgers from the booked ones."""
        self.append("buy_trades", buys)
        self.append("sell_trades", sells)

    def of_model(self, name: str, model: str | None) -> DataFrame:
        """Stored predictions or actions of one model (None: the stand-in)."""
        return self.read(name).where(F.col("model_name") == (model or STAND_IN))


def _shaped(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """The table's columns, with null for those that ``rows`` lacks."""
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in schema.fields])
