"""Jobs that maintain the stored tables (see ``openbell.plans.store``).

Each job is idempotent: rerunning it for the same input appends nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openbell.functions.calendar import utc_instant, utc_time
from openbell.operators import broker as bk
from openbell.operators import calendar as cal
from openbell.operators import forecast as fc
from openbell.operators import ingest as ing
from openbell.operators import ledger as lg
from openbell.operators import orders as od
from openbell.operators import prices as px
from openbell.operators import residuals as rs
from openbell.operators import signals as sg
from openbell.operators import state as st
from openbell.plans.store import Store
from openbell.sources.tables import Tables
from openbell.sources.text import read_text_bars


def ingest_bars(bars: DataFrame, companies: DataFrame, holidays: DataFrame,
                store: Store) -> None:
    """Validate bars, quarantine rejects, append first-landed new prices.

    The batch is ingested in landing order against what is stored: a key
    already stored keeps its price (the first write wins)."""
    classified = ing.classify_bars(bars, companies, holidays).persist()
    try:
        store.append("bar_quarantine", classified.where(F.col("reason").isNotNull())
                     .dropDuplicates(["bar_id"]))
        store.append("prices", ing.first_landed(classified.where(F.col("reason").isNull())))
    finally:
        classified.unpersist()


def run_price_ingest(spark: SparkSession, base_dir: str, store: Store,
                     landed_from=None, landed_until=None) -> None:
    """Ingest the landed bars (optionally only those landed in
    ``[landed_from, landed_until)``, UTC wall times) into the store."""
    t = Tables(spark, base_dir)
    bars = t.bars()
    if landed_from is not None:
        bars = bars.where(F.col("landed_at") >= utc_instant(landed_from))
    if landed_until is not None:
        bars = bars.where(F.col("landed_at") < utc_instant(landed_until))
    ingest_bars(bars, t.companies(), t.holidays(), store)


def run_text_ingest(spark: SparkSession, base_dir: str, store: Store, csv_dir: str, json_dir: str) -> None:
    """Ingest the bars of delivered text files, and set unreadable lines aside."""
    t = Tables(spark, base_dir)
    bars, unreadable = read_text_bars(spark, csv_dir, json_dir)
    store.append("text_quarantine", unreadable.distinct())
    ingest_bars(bars, t.companies(), t.holidays(), store)


def adopt_tables(spark: SparkSession, base_dir: str, store: Store, landed_until,
                 model: str = fc.DEFAULT_MODEL) -> None:
    """Fill an empty store with the prices, predictions and ledgers of an earlier
    deployment, whose last run had read the bars landed before ``landed_until``
    (a UTC wall time)."""
    t = Tables(spark, base_dir)
    store.append("prices", t.stored_prices())
    store.seed_ledgers(t.buy_trades(), t.sell_trades())
    predictions = t.stored_predictions().withColumn("model_name", F.lit(model))
    store.commit(store.write_parts("predictions", predictions), utc_time(landed_until))


def _flows(store: Store) -> DataFrame:
    return lg.signed(store.read("buy_trades"), store.read("sell_trades"))


def build_state(store: Store, model: str = fc.DEFAULT_MODEL) -> None:
    """Compute the state of every company under one model from all stored rows:
    prices, residuals, and trades before the day of the last run."""
    stands = store.committed()
    day = stands.booked_until or (stands.landed_until or utc_time()).date()
    state = st.merge_states(st.of_prices(store.read("prices"))
                            .unionByName(st.of_residuals(store.of_model("predictions", model).drop("model_name")))
                            .unionByName(st.of_flows(_flows(store).where(F.col("date") < F.lit(day)))))
    store.commit(store.write_parts("state", state.withColumn("model_name", F.lit(model))), booked_until=day)


def settled_parts(store: Store, new: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Write the predictions of the months of these prices anew, with the residuals
    that the prices set.  Returns the rows before and the parts to commit."""
    months = [row[0] for row in new.select(F.date_format("date", "yyyy-MM")).distinct().collect()]
    old = store.read("predictions", months)
    return old, store.write_parts("predictions", rs.update_residuals(old, new))


def settle_new_prices(spark: SparkSession, base_dir: str, store: Store, landed_until=None,
                      as_of: dt.date | None = None) -> None:
    """Take in the bars that landed since the last run and before ``landed_until``
    (a UTC wall time, by default the present).

    New prices are appended; each sets the residual of the stored predictions of
    its day and company; and the states of the companies are brought up to date,
    also with the trades before ``as_of``.  Only the months with a new price are
    rewritten.  What the run has read is noted together with these changes, after
    everything else is stored: a run that dies before is repeated by the next
    one, which finds the prices by their landing time.
    """
    stands, until = store.committed(), utc_time(landed_until)
    since = stands.landed_until
    if since and until <= since:
        return
    run_price_ingest(spark, base_dir, store, since, until)
    landed = F.col("landed_at") < F.lit(until)
    new = store.read("prices").where(landed & (F.col("landed_at") >= F.lit(since)) if since else landed)
    old, parts = settled_parts(store, new)
    states, booked = store.read("state"), stands.booked_until
    models = [row[0] for row in states.select("model_name").distinct().collect()]
    if models:
        each = F.explode(F.array(*map(F.lit, models))).alias("model_name")
        keys = ["date", "company"]
        met = old.join(new.select(*keys, "open"), keys).where(F.col("model_name").isin(models))
        changes = [st.of_prices(new.select("*", each)), st.of_residuals(met, sign=-1),
                   st.of_residuals(met.withColumn("residual", F.col("open") - F.col("model_predicted")))]
        if as_of and booked and as_of > booked:
            flows = _flows(store).where((F.col("date") >= F.lit(booked)) & (F.col("date") < F.lit(as_of)))
            changes.append(st.of_flows(flows.select("*", each)))
            booked = as_of
        parts |= store.write_parts("state", st.merge_states(reduce(DataFrame.unionByName, changes, states)))
    store.commit(parts, until, booked)


def state_before(store: Store, as_of: dt.date, model: str = fc.DEFAULT_MODEL) -> DataFrame:
    """The stored state as a run on ``as_of`` needs it: prices and settled
    predictions dated up to that day, and trades before it.

    What is stored for later days is taken off again.  There is little of it
    unless a past day is repeated, and only companies with later prices have
    their window read from the price table.
    """
    day, booked = F.lit(as_of), F.lit(store.committed().booked_until)
    state = store.of_model("state", model).drop("model_name")
    later = store.of_model("predictions", model).drop("model_name").where(F.col("date") > day)
    date = F.col("date")
    missing = _flows(store).where((date >= booked) & (date < day))
    early = _flows(store).where((date >= day) & (date < booked))
    newest = F.get("recent", F.lit(0))["date"]
    ahead = state.where(newest > day).select("company")
    windows = st.of_prices(px.last_n_prices(store.read("prices").join(ahead, "company", "left_semi"), as_of))
    kept = state.withColumn("recent", F.when(newest <= day, F.col("recent")).otherwise(F.array().cast(st.RECENT)))
    parts = [kept, windows, st.of_residuals(later, sign=-1), st.of_flows(missing), st.of_flows(early, sign=-1)]
    return st.merge_states(reduce(DataFrame.unionByName, parts)).drop("n_prices")


def write_features(store: Store) -> None:
    """Write the scaled feature table from the stored prices."""
    store.append("features", px.scaled_windows(store.read("prices").select(
        "date", "company", "open")))


def run_signal_backfill(spark: SparkSession, base_dir: str, store: Store,
                        model: str | None = fc.DEFAULT_MODEL, before: dt.date | None = None) -> None:
    """Forecast every stored window (the network, or the stand-in when
    ``model`` is None), or those ending ``before`` a day, then append predictions
    and actions."""
    t = Tables(spark, base_dir)
    prices = store.read("prices").select("date", "company", "open")
    if before:
        prices = prices.where(F.col("date") < F.lit(before))
    frame = (fc.mean_frame(prices, t.holidays()) if model is None
             else fc.lstm_frame(prices, t.holidays(), t.model_weights(), model))
    signals = (sg.signals_from_frame(frame)
               .withColumn("model_name", F.lit(model or fc.STAND_IN)).persist())
    try:
        store.append("predictions", signals)
        store.append("actions", signals)
    finally:
        signals.unpersist()


def run_forecast_backfill(spark: SparkSession, base_dir: str, store: Store,
                          model: str = fc.DEFAULT_MODEL) -> None:
    """Forecast every stored window with the network and append the
    predictions, settled where their day's price is stored."""
    t = Tables(spark, base_dir)
    prices = store.read("prices").select("date", "company", "open")
    frame = fc.lstm_frame(prices, t.holidays(), t.model_weights(), model)
    store.append("predictions", sg.settle_in_series(frame).withColumn("model_name", F.lit(model)))


def book_orders(orders: DataFrame, store: Store) -> None:
    """Write order records to the outbox and book them in the ledgers under
    their run day; existing ledger rows stay."""
    store.append("order_outbox", od.order_outbox(orders))
    rows = lg.ledger_rows(orders)
    store.append("buy_trades", rows.where(F.col("side") == "buy"))
    store.append("sell_trades", rows.where(F.col("side") == "sell"))
    booked, first = store.committed().booked_until, orders.agg(F.min("as_of")).first()[0]
    if booked and first and first < booked:
        # The state covers the ledgers of these days, so their new rows are missing in it.
        for (model,) in store.read("state").select("model_name").distinct().collect():
            build_state(store, model)


def run_order_backfill(store: Store, lot: int = od.LOT,
                       model: str | None = fc.DEFAULT_MODEL) -> None:
    """Size orders over every stored action of one model and book them."""
    actions = store.of_model("actions", model).select("as_of", "date", "company", "action")
    book_orders(od.order_backfill(actions, lot), store)


def run_trading_days(spark: SparkSession, base_dir: str, store: Store, start, end=None,
                     lot: int = od.LOT, model: str | None = fc.DEFAULT_MODEL) -> DataFrame:
    """The trading step for every trading day in ``[start, end]`` (one day
    when ``end`` is None): each run trades the model's newest stored actions made by
    then, sizes them against the stored ledgers plus the orders of earlier
    runs, and books them under its day.  Computed for all days at once with
    running windows, it books exactly what running the days one after
    another would.  Returns the orders (``as_of, company, action, quantity,
    holding_before``)."""
    t = Tables(spark, base_dir)
    if end is None:
        day = dt.date.fromisoformat(str(start))
        run_days = spark.createDataFrame([(day,)], "run_day date")
    else:
        run_days = (cal.trading_days(t.holidays(), start, end)
                    .withColumnRenamed("day", "run_day"))
    signals = store.of_model("actions", model).select("as_of", "date", "company", "action")
    orders = od.replay_orders(od.traded_actions(signals, run_days),
                              store.read("buy_trades"), store.read("sell_trades"), lot)
    # Written before booking: the orders depend on the ledgers they update,
    # so they must not be recomputed once booking has begun.
    store.append("run_orders", orders)
    booked = store.read("run_orders").join(run_days.withColumnRenamed("run_day", "as_of"),
                                           "as_of", "left_semi")
    book_orders(booked, store)
    return booked


def run_daily(spark: SparkSession, base_dir: str, store: Store, as_of,
              model: str = fc.DEFAULT_MODEL, lot: int = od.LOT, landed_until=None) -> DataFrame:
    """One run day: take in the bars landed since the last run, forecast every
    company priced on ``as_of`` from its newest window, boost by its bias,
    decide, size against the shares held before the day, and book.

    Windows, biases and holdings come from the stored state, one row a company,
    so a run costs one day of data.  Its result is stored first, and predictions,
    actions, order records and ledger rows follow from the stored rows; repeating
    a day, or finishing one that was cut off, adds only what is missing.  Returns
    the day's actions with their order sizes.
    """
    t = Tables(spark, base_dir)
    day = dt.date.fromisoformat(str(as_of))
    settle_new_prices(spark, base_dir, store, landed_until, day)
    if store.of_model("state", model).isEmpty():
        build_state(store, model)
    known = state_before(store, day, model)
    priced = known.where((F.size("recent") == px.WINDOW) & (F.get("recent", F.lit(0))["date"] == F.lit(day)))
    windows = px.scale_lags(priced.select(
        F.lit(day).alias("as_of"), "company", F.get("recent", F.lit(0))["open"].alias("last_open"),
        "residual_sum", "residual_count", "holding", F.col("recent.open").alias("lags")),
        keep=("last_open", "residual_sum", "residual_count", "holding"))
    decided = sg.decide(fc.network_frame(windows.withColumn("model_name", F.lit(model)), t.holidays(),
                                         fc.load_models(t.model_weights(), [model])))
    bias = F.when(F.col("residual_count") > 0, F.col("residual_sum").cast("double") / F.col("residual_count"))
    held = F.greatest("holding", F.lit(0))
    store.append("daily_results", decided.withColumn("bias", F.coalesce(bias, F.lit(0.0))).withColumn(
        "quantity", F.when(F.col("action") == "buy", F.lit(lot)).otherwise(held)))

    results = store.of_model("daily_results", model).where(F.col("as_of") == F.lit(day))
    store.append("predictions", results)
    store.append("actions", results)
    book_orders(results.where(F.col("quantity") > 0), store)
    return results.select("as_of", "date", "company", "model_predicted", "boosted_prediction", "action", "quantity")


def run_broker_ingest(spark: SparkSession, base_dir: str, store: Store) -> None:
    """Parse the broker log into typed events and a quarantine."""
    messages = Tables(spark, base_dir).broker_messages()
    store.append("broker_events", bk.broker_events(messages))
    store.append("broker_quarantine", bk.broker_quarantine(messages))
