"""Jobs on maintained tables: each fills a new store, runs, and returns the rows
that are then stored.

The store lies in the shared folder of the session.  Deployments call the same
jobs (``openbell.plans.jobs``) on a store of their own, day after day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openbell.functions.calendar import utc_instant
from openbell.operators import orders as od
from openbell.operators import state as st
from openbell.operators.audit import store_audit as audit
from openbell.operators.forecast import DEFAULT_MODEL, STAND_IN, mean_model_forecast
from openbell.operators.ledger import sided
from openbell.plans import jobs
from openbell.plans.forecasting import SETTLED_COLUMNS, SIGNAL_COLUMNS
from openbell.plans.store import Store
from openbell.session import fresh_location
from openbell.sources.tables import Tables

LAST_RUN = "2024-06-01 12:00:00"
PREDICTION_COLUMNS = ["date", "company", "model_predicted", "residual"]


def new_store(spark: SparkSession) -> Store:
    return Store(spark, fresh_location(spark, "store"))


def _with_prices(spark: SparkSession, base_dir: str, ledgers: bool = False) -> Store:
    """A new store with the prices of all landed bars, and the booked ledgers."""
    store = new_store(spark)
    jobs.run_price_ingest(spark, base_dir, store)
    if ledgers:
        t = Tables(spark, base_dir)
        store.seed_ledgers(t.buy_trades(), t.sell_trades())
    return store


def _with_signals(spark: SparkSession, base_dir: str, ledgers: bool = False) -> Store:
    """As above, with the stand-in's predictions and actions."""
    store = _with_prices(spark, base_dir, ledgers)
    jobs.run_signal_backfill(spark, base_dir, store, model=None)
    return store


def price_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine invalid bars and store one opening price per day and company."""
    return _with_prices(spark, base_dir).read("prices").select("date", "company", "open")


def text_bar_ingest(spark: SparkSession, base_dir: str, csv_dir: str, json_dir: str) -> DataFrame:
    """The prices stored from bars delivered as CSV and JSON lines."""
    store = new_store(spark)
    jobs.run_text_ingest(spark, base_dir, store, csv_dir, json_dir)
    return store.read("prices").select("date", "company", "open")


def insert_new_prices(spark: SparkSession, base_dir: str, cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    """The prices that the bars landed from ``cutoff`` on add to a stored table."""
    store = new_store(spark)
    jobs.run_price_ingest(spark, base_dir, store, landed_until=cutoff)
    jobs.run_price_ingest(spark, base_dir, store, landed_from=cutoff)
    return store.read("prices").where(F.col("landed_at") >= utc_instant(cutoff)).select("date", "company", "open")


def scaled_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored feature table of every full price window."""
    store = _with_prices(spark, base_dir)
    jobs.write_features(store)
    return store.read("features")


def forecast_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The network's stored and settled prediction for every window."""
    store = _with_prices(spark, base_dir)
    jobs.run_forecast_backfill(spark, base_dir, store)
    return store.read("predictions").select(*SETTLED_COLUMNS)


def forecast_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stand-in's stored predictions after all stored prices have settled them."""
    t, store = Tables(spark, base_dir), _with_prices(spark, base_dir)
    forecasts = mean_model_forecast(store.read("prices"), t.holidays())
    store.append("predictions", forecasts.withColumn("model_name", F.lit(STAND_IN)))
    store.commit(jobs.settled_parts(store, store.read("prices"))[1])
    return store.read("predictions").select(*SETTLED_COLUMNS)


def _signals(store: Store) -> DataFrame:
    return store.read("predictions").join(store.read("actions").drop("as_of"), ["model_name", "date", "company"])


def signals_mean_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stand-in's stored predictions and actions for every window."""
    return _signals(_with_signals(spark, base_dir)).select(*SIGNAL_COLUMNS)


def signal_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The network's stored predictions and actions for every window."""
    store = _with_prices(spark, base_dir)
    jobs.run_signal_backfill(spark, base_dir, store)
    return _signals(store).select("date", "company", "as_of", "model_predicted", "boosted_prediction", "action")


def _with_orders(spark: SparkSession, base_dir: str) -> Store:
    store = _with_signals(spark, base_dir, ledgers=True)
    jobs.run_order_backfill(store, model=None)
    return store


def order_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sized orders of all stored signals, booked in the ledgers."""
    return od.order_backfill(_with_orders(spark, base_dir).read("actions"))


def order_outbox(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored broker order records of all sized orders."""
    return _with_orders(spark, base_dir).read("order_outbox")


def ledger_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows that all sized orders have added to the stored ledgers."""
    t, store = Tables(spark, base_dir), _with_orders(spark, base_dir)
    before = sided(t.buy_trades(), t.sell_trades())
    return (sided(store.read("buy_trades"), store.read("sell_trades"))
            .join(before, ["side", "date", "company"], "left_anti"))


def daily_trade(spark: SparkSession, base_dir: str, as_of: str = "2024-06-03") -> DataFrame:
    """The orders of one run, stored in the outbox and booked under its day."""
    store = _with_signals(spark, base_dir, ledgers=True)
    return jobs.run_trading_days(spark, base_dir, store, as_of, model=None).select(
        "company", "action", "quantity", "holding_before")


def daily_replay(spark: SparkSession, base_dir: str, start: str = "2024-01-02", end: str = "2024-12-31") -> DataFrame:
    """The orders of every run in a range of days, each booked before the next."""
    store = _with_signals(spark, base_dir, ledgers=True)
    return jobs.run_trading_days(spark, base_dir, store, start, end, model=None)


def daily_run(spark: SparkSession, base_dir: str, as_of: str = "2024-06-03") -> DataFrame:
    """One run day after a backfill of all earlier days."""
    store = _with_prices(spark, base_dir, ledgers=True)
    jobs.run_signal_backfill(spark, base_dir, store, before=dt.date.fromisoformat(as_of))
    return jobs.run_daily(spark, base_dir, store, as_of)


def broker_event_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored typed events of the broker log; malformed messages are quarantined."""
    store = new_store(spark)
    jobs.run_broker_ingest(spark, base_dir, store)
    return store.read("broker_events")


def settle_predictions(spark: SparkSession, base_dir: str, last_run: str = LAST_RUN) -> DataFrame:
    """The stored predictions after the prices that arrived since ``last_run``
    have set the residuals of their days."""
    store = new_store(spark)
    jobs.adopt_tables(spark, base_dir, store, last_run)
    jobs.settle_new_prices(spark, base_dir, store)
    return store.read("predictions").select(*PREDICTION_COLUMNS)


def company_state(spark: SparkSession, base_dir: str, last_run: str = LAST_RUN) -> DataFrame:
    """Each registered company's newest forty prices, sum of residuals and
    holding: the state after ``last_run``, updated with the bars landed since."""
    store = new_store(spark)
    jobs.adopt_tables(spark, base_dir, store, last_run)
    jobs.build_state(store)
    jobs.settle_new_prices(spark, base_dir, store, as_of=dt.date.max)
    return st.state_report(store.of_model("state", DEFAULT_MODEL).drop("model_name"), Tables(spark, base_dir).companies())


def daily_run_stored(spark: SparkSession, base_dir: str, as_of: str = "2024-06-03", last_run: str = LAST_RUN,
                     landed_until: str = "2024-06-04 12:00:00") -> DataFrame:
    """One run day on the tables that the runs before it left: forecasts, biases,
    actions and order sizes of the companies priced on ``as_of``."""
    store = new_store(spark)
    jobs.adopt_tables(spark, base_dir, store, last_run)
    jobs.run_daily(spark, base_dir, store, as_of, landed_until=landed_until)
    return store.read("daily_results").drop("model_name")


def predictions_newest_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored predictions with their residuals, newest first, then by company."""
    return (Tables(spark, base_dir).stored_predictions().select(*PREDICTION_COLUMNS)
            .orderBy(F.col("date").desc(), "company"))


def store_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every problem of every stored price, forecast and trade."""
    t = Tables(spark, base_dir)
    return audit(t.stored_prices(), t.stored_predictions(), t.buy_trades(), t.sell_trades(), t.trade_fills(),
                 t.companies(), t.holidays())
