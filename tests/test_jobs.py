"""Maintained tables: appends are keyed, reruns add nothing."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F
from openbell.plans import ingest, jobs, trading
from openbell.plans.store import Store
from openbell.sources.tables import Tables
from tests.compare import rows_of


def fresh_store(spark) -> Store:
    root = spark.conf.get("spark.checkpoint.dir")
    return Store(spark, f"{root}/store-{uuid.uuid4().hex[:8]}")


def counts(store: Store, names):
    return {n: store.read(n).count() for n in names}


def test_ingest_in_two_landings_equals_batch(spark, data_root):
    base = os.path.join(data_root, "odd")
    store = fresh_store(spark)
    jobs.run_price_ingest(spark, base, store, landed_until="2022-01-01 00:00:00")
    jobs.run_price_ingest(spark, base, store, landed_from="2022-01-01 00:00:00")
    before = counts(store, ["prices", "bar_quarantine"])
    jobs.run_price_ingest(spark, base, store)
    assert counts(store, ["prices", "bar_quarantine"]) == before
    stored = store.read("prices").select("date", "company", "open")
    assert sorted(rows_of(stored.collect())) == sorted(
        rows_of(ingest.price_ingest(spark, base).collect()))
    assert before["bar_quarantine"] == ingest.bar_quarantine(spark, base).count()


def test_runs_that_see_only_landed_bars_store_every_price(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    store = fresh_store(spark)
    for until in ("2020-03-01", "2021-07-15", "2021-07-16", "2023-01-01", "2100-01-01"):
        landed = t.bars().where(F.col("landed_at") < F.lit(until).cast("timestamp"))
        jobs.ingest_bars(landed, t.companies(), t.holidays(), store)
    stored = store.read("prices").select("date", "company", "open")
    expected = ingest.price_ingest(spark, os.path.join(data_root, "sf0.001"))
    assert sorted(rows_of(stored.collect())) == sorted(rows_of(expected.collect()))


def test_daily_run_stores_what_an_interrupted_run_left_out(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    store = fresh_store(spark)
    # The state after a run that died between its two appends.
    store.append("bar_quarantine", ingest.bar_quarantine(spark, base))
    jobs.run_daily(spark, base, store, "2024-06-03")
    stored = store.read("prices").select("date", "company", "open")
    assert sorted(rows_of(stored.collect())) == sorted(rows_of(ingest.price_ingest(spark, base).collect()))


def test_daily_run_books_once(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    t = Tables(spark, base)
    store = fresh_store(spark)
    store.seed_ledgers(t.buy_trades(), t.sell_trades())
    jobs.run_price_ingest(spark, base, store)
    jobs.run_signal_backfill(spark, base, store)
    day = "2024-06-03"
    sized = rows_of(jobs.run_daily(spark, base, store, day).collect())
    expected = rows_of(trading.daily_run(spark, base, day).collect())
    assert sorted(sized) == sorted(expected)
    names = ["prices", "predictions", "actions", "order_outbox", "buy_trades", "sell_trades"]
    after_first = counts(store, names)
    jobs.run_daily(spark, base, store, day).count()
    assert counts(store, names) == after_first
    booked = store.read("order_outbox").where(F.col("as_of") == dt.date(2024, 6, 3)).count()
    assert booked == sum(1 for r in sized if r[-1] > 0)


def test_weekday_filter(spark):
    from openbell.operators.calendar import weekday_filter

    days = spark.createDataFrame([(dt.date(2021, 1, 1) + dt.timedelta(days=i),) for i in range(7)],
                                 "day date")
    kept = sorted(r.day.weekday() for r in weekday_filter(days, "day").collect())
    assert kept == [0, 1, 2, 3, 4]


def first_predictions(spark, base):
    from openbell.plans import forecasting

    return forecasting.signals_mean_model(spark, base).count()
