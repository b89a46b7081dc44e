"""Order, ledger, holding and cash jobs, and the daily run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openbell.operators import account as ac
from openbell.operators import calendar as cal
from openbell.operators import ledger as lg
from openbell.operators import orders as od
from openbell.operators import signals as sg
from openbell.operators.forecast import DEFAULT_MODEL, lstm_frame
from openbell.plans.forecasting import signals_frame
from openbell.plans.ingest import stored_prices
from openbell.sources.tables import Tables


def order_backfill(spark: SparkSession, base_dir: str, lot: int = od.LOT) -> DataFrame:
    """Sized orders over the whole stand-in signal history."""
    return od.order_backfill(signals_frame(Tables(spark, base_dir)), lot)


def order_outbox(spark: SparkSession, base_dir: str, lot: int = od.LOT) -> DataFrame:
    """Broker order records for every sized order."""
    return od.order_outbox(order_backfill(spark, base_dir, lot))


def ledger_append(spark: SparkSession, base_dir: str, lot: int = od.LOT) -> DataFrame:
    """Ledger rows the sized orders add, never overwriting a stored row."""
    t = Tables(spark, base_dir)
    return lg.ledger_append(order_backfill(spark, base_dir, lot), t.buy_trades(),
                            t.sell_trades())


def shares_by_company(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total shares and rows per company in each ledger."""
    t = Tables(spark, base_dir)
    return lg.shares_by_company(t.buy_trades(), t.sell_trades())


def current_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bought minus sold, companies present in both ledgers only."""
    t = Tables(spark, base_dir)
    return lg.current_shares(t.buy_trades(), t.sell_trades())


def positions_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bought minus sold for every company in either ledger."""
    t = Tables(spark, base_dir)
    return lg.positions(t.buy_trades(), t.sell_trades())


def shares_owned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holding after every day a company traded."""
    t = Tables(spark, base_dir)
    return lg.shares_owned(t.buy_trades(), t.sell_trades())


def trade_asof_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ledger row with its company's newest price on or before its date."""
    t = Tables(spark, base_dir)
    return lg.trade_asof_price(t.buy_trades(), t.sell_trades(), stored_prices(t))


def cash_balance(spark: SparkSession, base_dir: str, start=1000) -> DataFrame:
    """Cash left from ``start`` after all trades priced at that day's open."""
    t = Tables(spark, base_dir)
    return lg.cash_balance(t.buy_trades(), t.sell_trades(), stored_prices(t), start)


def cash_history(spark: SparkSession, base_dir: str, start=1000) -> DataFrame:
    """Running cash after each date with priced trades."""
    t = Tables(spark, base_dir)
    return lg.cash_history(t.buy_trades(), t.sell_trades(), stored_prices(t), start)


def _one_day(spark: SparkSession, as_of) -> DataFrame:
    day = dt.date.fromisoformat(str(as_of))
    return spark.createDataFrame([(day,)], "run_day date")


def daily_trade(spark: SparkSession, base_dir: str, as_of: str = "2024-06-03",
                lot: int = od.LOT) -> DataFrame:
    """One run's trading step: the newest actions sized against the ledgers."""
    t = Tables(spark, base_dir)
    actions = od.traded_actions(signals_frame(t), _one_day(spark, as_of))
    return od.replay_orders(actions, t.buy_trades(), t.sell_trades(), lot).select(
        "company", "action", "quantity", "holding_before")


def daily_replay(spark: SparkSession, base_dir: str, start: str = "2024-01-02",
                 end: str = "2024-12-31", lot: int = od.LOT) -> DataFrame:
    """The trading step replayed over every trading day in ``[start, end]``,
    each run's booked orders feeding later runs' holdings."""
    t = Tables(spark, base_dir)
    run_days = cal.trading_days(t.holidays(), start, end).withColumnRenamed("day", "run_day")
    actions = od.traded_actions(signals_frame(t), run_days)
    return od.replay_orders(actions, t.buy_trades(), t.sell_trades(), lot)


def daily_run(spark: SparkSession, base_dir: str, as_of: str = "2024-06-03",
              model: str = DEFAULT_MODEL, lot: int = od.LOT) -> DataFrame:
    """One run day end to end: the network's forecast made on ``as_of`` for
    every company priced that day with a full window, boosted by its bias,
    the action, and the order size against ledger holdings before the day
    (0 when a sell finds nothing to sell)."""
    t = Tables(spark, base_dir)
    day = F.to_date(F.lit(str(as_of)))
    # Prices after the run day feed neither the day's forecast nor the bias
    # (earlier forecasts are settled by prices up to the run day), so later
    # windows are never scored.
    prices = stored_prices(t).where(F.col("date") <= day)
    frame = lstm_frame(prices, t.holidays(), t.model_weights(), model)
    signals = sg.signals_from_frame(frame).where(F.col("as_of") == day)
    held = lg.positions(t.buy_trades(), t.sell_trades(), before=as_of)
    rows = signals.join(held, "company", "left")
    holding = F.coalesce(F.col("num_shares"), F.lit(0))
    qty = F.when(F.col("action") == "buy", F.lit(lot)).otherwise(
        F.greatest(holding, F.lit(0)))
    return rows.select("as_of", "date", "company", "model_predicted", "boosted_prediction",
                       "action", qty.cast("bigint").alias("quantity"))


def _filled_trades(t: Tables) -> DataFrame:
    return ac.filled_trades(t.buy_trades(), t.sell_trades(), t.trade_fills())


def account_history(spark: SparkSession, base_dir: str, start=1000) -> DataFrame:
    """Cash at the prices paid, value of the shares held, and their total after
    every trading day."""
    t = Tables(spark, base_dir)
    return ac.account_history(_filled_trades(t), stored_prices(t), start)


def realized_profits(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every sale earned with the oldest shares held."""
    return ac.realized_profits(_filled_trades(Tables(spark, base_dir)))


def strategy_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """What trading all stored forecasts would have made, under both bias rules."""
    t = Tables(spark, base_dir)
    return ac.strategy_backtest(t.stored_predictions(), t.stored_prices())


def actions_newest_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stand-in signals as ``date, company, boosted_prediction, action``, newest
    first, then by company."""
    return (signals_frame(Tables(spark, base_dir)).select("date", "company", "boosted_prediction", "action")
            .orderBy(F.col("date").desc(), "company"))
