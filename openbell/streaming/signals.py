"""Streaming settlement, signals and orders.

* ``start_residual_stream`` settles stored forecasts as prices arrive,
  reading only the forecasts of each batch's dates and appending keyed by
  forecast, so each residual is emitted once across restarts.
* ``start_action_stream`` keeps, per company, the last forty in-order opens,
  the forecast awaiting its day's price, and the running residual sum and
  count in Spark's state store (``applyInPandasWithState``), and emits each
  new forecast's boosted value and action.  A price dated on or before the
  company's newest in-order price is late: it is reported and feeds nothing.
* ``start_order_stream`` carries each company's holding in the state store
  and sizes orders from the emitted actions; an action dated on or before
  one already processed is reported and not ordered.

Per-company state is bounded (forty opens and a few counters), so state
size grows with the number of companies, not with history.
"""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from openbell.functions.money import from_cents
from openbell.operators.calendar import with_next_trading_day
from openbell.session import ship_by_value
from openbell.streaming.price_ingest import PRICE_TABLE
from openbell.streaming.tables import append_new_keys

WINDOW = 40
LOT = 100

SETTLED = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("company", T.StringType()),
    T.StructField("model_predicted", T.DecimalType(15, 2)),
    T.StructField("open", T.DecimalType(15, 2)),
    T.StructField("residual", T.DecimalType(15, 2)),
])

ACTION_EVENTS = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("company", T.StringType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("model_predicted", T.DecimalType(15, 2)),
    T.StructField("boosted_prediction", T.DecimalType(15, 2)),
    T.StructField("action", T.StringType()),
])

ACTION_STATE = T.StructType([
    T.StructField("last_date", T.DateType()),
    T.StructField("opens", T.ArrayType(T.LongType())),
    T.StructField("pending_date", T.DateType()),
    T.StructField("pending_cents", T.LongType()),
    T.StructField("residual_sum", T.LongType()),
    T.StructField("residual_count", T.LongType()),
])

ORDER_EVENTS = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("date", T.DateType()),
    T.StructField("company", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("holding_after", T.LongType()),
])

ORDER_STATE = T.StructType([
    T.StructField("holding", T.LongType()),
    T.StructField("last_date", T.DateType()),
])


def settle_batch(prices: DataFrame, forecasts: DataFrame, out_path: str) -> None:
    """Settle the forecasts of one batch of arriving prices.

    Only forecasts within the batch's date range are read, so Parquet
    statistics skip the rest of the forecast table; the keyed append emits
    each forecast's residual once, whatever the batch boundaries."""
    bounds = prices.agg(F.min("date"), F.max("date")).first()
    if bounds[0] is None:
        return
    window = forecasts.where(F.col("date").between(bounds[0], bounds[1]))
    settled = (prices.select("date", "company", "open")
               .join(window.select("date", "company", "model_predicted"),
                     ["date", "company"], "inner")
               .select("date", "company", "model_predicted", "open",
                       (F.col("open") - F.col("model_predicted")).cast("decimal(15,2)")
                       .alias("residual")))
    append_new_keys(settled, out_path, ["date", "company"], SETTLED, range_col="date")


def start_residual_stream(spark: SparkSession, price_dir: str, forecasts: DataFrame,
                          out_path: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Emit ``open - model_predicted`` for every arriving price that has a
    stored forecast (``date, company, model_predicted, open, residual``)."""
    reader = spark.readStream.schema(PRICE_TABLE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    prices = reader.parquet(price_dir)

    def each(batch: DataFrame, _batch_id: int) -> None:
        settle_batch(batch, forecasts, out_path)

    return (prices.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def half_up(num, den: int):
    """Round ``num / den`` half up (away from zero), exactly; ``den > 0``."""
    mag = (2 * abs(num) + den) // (2 * den)
    return np.where(num < 0, -mag, mag)


_EPOCH = dt.date(1970, 1, 1).toordinal()
# What the action step returns, in days since 1970 and cents.
_ACTION_ROWS = "company string, as_of int, date int, late boolean, forecast bigint, boosted bigint, buy boolean"


def _together(batches) -> pd.DataFrame:
    """The rows of a company, which mostly come as one batch."""
    first, *others = batches
    return pd.concat([first, *others], ignore_index=True) if others else first


def _day(date: dt.date | None) -> int | None:
    """Days since 1970, as the steps count them; the state keeps dates."""
    return None if date is None else date.toordinal() - _EPOCH


def _date(day: int | None) -> dt.date | None:
    return None if day is None else dt.date.fromordinal(day + _EPOCH)


def _in_order(days: np.ndarray, last: int | None) -> np.ndarray:
    """Which days come after ``last`` and every day before them."""
    newest = np.maximum.accumulate(np.r_[np.iinfo(np.int64).min if last is None else last, days])
    return days > newest[:-1]


def _boosted(forecast: np.ndarray, total: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``forecast - total / count`` as a whole number and the fraction, in
    ``count`` parts, that is still to be taken off; and rounded half up."""
    whole, part = np.divmod(total, count)
    whole = forecast - whole
    negative = (whole < 0) | ((whole == 0) & (part > 0))
    down = np.where(negative, 2 * part >= count, 2 * part > count)
    return whole, whole - down


def _action_updater(window: int):
    def update(key, batches, state):
        if state.exists:
            last_day, opens, due, due_cents, total, count = state.get
        else:
            last_day, opens, due, due_cents, total, count = None, [], None, None, 0, 0
        last_day, due = _day(last_day), _day(due)
        rows = _together(batches)
        order = np.lexsort((rows["bar_id"], rows["landed_at"]))
        days, targets, cents = (rows[c].to_numpy(dtype=np.int64)[order] for c in ("day", "next_day", "cents"))
        fresh = _in_order(days, last_day)
        late, days, targets, cents = days[~fresh], days[fresh], targets[fresh], cents[fresh]
        held = len(opens)
        opens = np.r_[np.array(opens, dtype=np.int64), cents]
        # The mean of the last ``window`` opens, once there are so many.
        sums = np.cumsum(np.r_[np.zeros(window, dtype=np.int64), opens])
        forecast = half_up((sums[window:] - sums[:-window])[held:], window)
        full = np.arange(held + 1, len(opens) + 1) >= window
        # A price settles the forecast made on the price before it, if made for its day.
        made = np.r_[due is not None, full][:-1]
        made_for, made_cents = np.r_[due or 0, targets][:-1], np.r_[due_cents or 0, forecast][:-1]
        settled = made & (made_for == days)
        totals = total + np.cumsum(np.where(settled, cents - made_cents, 0))
        counts = count + np.cumsum(settled)
        whole, boosted = _boosted(forecast, totals, np.maximum(counts, 1))
        if len(days):
            last_day, total, count = int(days[-1]), int(totals[-1]), int(counts[-1])
            due, due_cents = (int(targets[-1]), int(forecast[-1])) if full[-1] else (None, None)
        state.update((_date(last_day), opens[-window:].tolist(), _date(due), due_cents, total, count))
        none = np.zeros(len(late), dtype=np.int64)
        yield pd.DataFrame({
            "company": key[0], "as_of": np.r_[days[full], late], "date": np.r_[targets[full], late],
            "late": np.arange(full.sum() + len(late)) >= full.sum(), "forecast": np.r_[forecast[full], none],
            "boosted": np.r_[boosted[full], none], "buy": np.r_[(whole > cents)[full], none > 0]})
    return update


def start_action_stream(spark: SparkSession, price_dir: str, holidays: DataFrame,
                        out_path: str, checkpoint: str, window: int = WINDOW,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Emit one action per new in-order price with a full window, and a
    ``late`` event per late price (``ACTION_EVENTS``)."""
    ship_by_value(sys.modules[__name__])
    reader = spark.readStream.schema(PRICE_TABLE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    prices = with_next_trading_day(reader.parquet(price_dir), "date", holidays, out="next_date")
    numbers = prices.select("company", F.unix_date("date").alias("day"), F.unix_date("next_date").alias("next_day"),
                            (F.col("open") * 100).cast("bigint").alias("cents"),
                            F.unix_micros("landed_at").alias("landed_at"), "bar_id")
    made = numbers.groupBy("company").applyInPandasWithState(
        _action_updater(window), _ACTION_ROWS, ACTION_STATE, "append", GroupStateTimeout.NoTimeout)
    action = ~F.col("late")
    events = made.select(
        F.when(action, "action").otherwise("late").alias("kind"),
        F.when(action, F.date_from_unix_date("date")).alias("date"), "company",
        F.date_from_unix_date("as_of").alias("as_of"),
        F.when(action, from_cents(F.col("forecast"))).alias("model_predicted"),
        F.when(action, from_cents(F.col("boosted"))).alias("boosted_prediction"),
        F.when(action, F.when(F.col("buy"), "buy").otherwise("sell")).alias("action"))
    return (events.writeStream.format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# What the order step returns, in days since 1970.
_ORDER_ROWS = "company string, as_of int, date int, stale boolean, buy boolean, quantity bigint, holding_after bigint"


def _order_updater(lot: int):
    def update(key, batches, state):
        holding, last_day = state.get if state.exists else (0, None)
        last_day = _day(last_day)
        rows = _together(batches).sort_values("day")
        days, buy = rows["day"].to_numpy(dtype=np.int64), rows["buy"].to_numpy(dtype=bool)
        fresh = _in_order(days, last_day)
        # Without sells a company would hold ``unsold``; all of it is gone after each sell.
        bought = fresh & buy
        unsold = holding + lot * (np.cumsum(bought) - bought)
        sold = np.maximum.accumulate(np.r_[0, np.where(fresh & ~buy, unsold, 0)])[:-1]
        before = unsold - sold
        after = np.where(buy, before + lot, 0)
        if fresh.any():
            holding, last_day = int(after[fresh][-1]), int(days[fresh][-1])
        state.update((holding, _date(last_day)))
        told = ~fresh | buy | (before > 0)
        yield pd.DataFrame({"company": key[0], "as_of": rows["as_of"].to_numpy()[told], "date": days[told],
                            "stale": ~fresh[told], "buy": buy[told],
                            "quantity": np.where(buy, lot, before)[told], "holding_after": after[told]})
    return update


OUTBOX = T.StructType([
    T.StructField("order_key", T.StringType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("order_type", T.StringType()),
    T.StructField("security_type", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("primary_exchange", T.StringType()),
    T.StructField("currency", T.StringType()),
])


def start_order_stream(spark: SparkSession, action_dir: str, orders_path: str,
                       outbox_path: str, checkpoint: str, lot: int = LOT,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Size orders from the action stream, carrying holdings in the state
    store; orders and stale reports go to ``orders_path`` (keyed by
    (kind, date, company)), order records to the outbox (keyed by
    ``order_key``)."""
    from openbell.operators.orders import order_outbox

    ship_by_value(sys.modules[__name__])
    reader = spark.readStream.schema(ACTION_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    actions = reader.parquet(action_dir).where(F.col("kind") == "action")
    numbers = actions.select("company", F.unix_date("as_of").alias("as_of"), F.unix_date("date").alias("day"),
                             (F.col("action") == "buy").alias("buy"))
    made = numbers.groupBy("company").applyInPandasWithState(
        _order_updater(lot), _ORDER_ROWS, ORDER_STATE, "append", GroupStateTimeout.NoTimeout)
    order = ~F.col("stale")
    events = made.select(
        F.when(order, "order").otherwise("stale").alias("kind"), F.date_from_unix_date("as_of").alias("as_of"),
        F.date_from_unix_date("date").alias("date"), "company", F.when(F.col("buy"), "buy").otherwise("sell").alias("action"),
        F.when(order, F.col("quantity")).alias("quantity"), F.when(order, F.col("holding_after")).alias("holding_after"))

    def each(batch: DataFrame, _batch_id: int) -> None:
        batch = batch.persist()
        try:
            append_new_keys(batch.dropDuplicates(["kind", "date", "company"]), orders_path,
                            ["kind", "date", "company"], ORDER_EVENTS, range_col="date")
            outbox = order_outbox(batch.where(F.col("kind") == "order")).dropDuplicates(
                ["order_key"])
            append_new_keys(outbox, outbox_path, ["order_key"], OUTBOX, range_col="as_of")
        finally:
            batch.unpersist()

    return (events.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
