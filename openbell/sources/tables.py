"""Declared schemas of the landed tables and a reader bound to one folder.

Every table is read with an explicit ``StructType`` so that a malformed or
drifting file fails loudly instead of being inferred into another shape,
and so that the Parquet scan can prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Landed daily bar records as sent by market-data feeds.
BARS = T.StructType([
    T.StructField("bar_id", T.LongType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("dividends", T.DoubleType()),
    T.StructField("stock_splits", T.DoubleType()),
    T.StructField("company", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

# Registry of listed share classes.
COMPANIES = T.StructType([
    T.StructField("short_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("active", T.BooleanType()),
])

# Exchange closing days as published.
HOLIDAYS = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("name", T.StringType()),
])

# Forecasting-network tensors, one row per tensor, values row-major.
MODEL_WEIGHTS = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("tensor", T.StringType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.FloatType())),
])

# Which model scores a company; unrouted companies use the default model.
MODEL_ROUTES = T.StructType([
    T.StructField("company", T.StringType()),
    T.StructField("model_name", T.StringType()),
])

# Booked orders, dated with the day of the run that booked them.
LEDGER = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("company", T.StringType()),
    T.StructField("num_shares", T.LongType()),
])

# Prices and forecasts as a running deployment left them.
STORED_PRICES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("company", T.StringType()),
    T.StructField("open", T.DecimalType(15, 2)),
])
STORED_PREDICTIONS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("company", T.StringType()),
    T.StructField("model_predicted", T.DecimalType(15, 2)),
    T.StructField("residual", T.DecimalType(15, 2)),
])

# Average price per share of a booked trade that was filled.
TRADE_FILLS = T.StructType([
    T.StructField("side", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("company", T.StringType()),
    T.StructField("price", T.DecimalType(15, 2)),
])

# Raw broker callback log.
BROKER_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {
    "bars": BARS,
    "companies": COMPANIES,
    "holidays": HOLIDAYS,
    "model_weights": MODEL_WEIGHTS,
    "model_routes": MODEL_ROUTES,
    "buy_trades": LEDGER,
    "sell_trades": LEDGER,
    "stored_prices": STORED_PRICES,
    "stored_predictions": STORED_PREDICTIONS,
    "trade_fills": TRADE_FILLS,
    "broker_messages": BROKER_MESSAGES,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Landed tables of one folder (``<base_dir>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def bars(self) -> DataFrame:
        return self.read("bars")

    def companies(self) -> DataFrame:
        return self.read("companies")

    def holidays(self) -> DataFrame:
        return self.read("holidays")

    def model_weights(self) -> DataFrame:
        return self.read("model_weights")

    def model_routes(self) -> DataFrame:
        return self.read("model_routes")

    def buy_trades(self) -> DataFrame:
        return self.read("buy_trades")

    def sell_trades(self) -> DataFrame:
        return self.read("sell_trades")

    def broker_messages(self) -> DataFrame:
        return self.read("broker_messages")

    def stored_prices(self) -> DataFrame:
        return self.read("stored_prices")

    def stored_predictions(self) -> DataFrame:
        return self.read("stored_predictions")

    def trade_fills(self) -> DataFrame:
        return self.read("trade_fills")
