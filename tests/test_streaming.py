"""Streaming jobs over small landing folders, with stops and restarts.

All tickers, prices and days below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from openbell.sources.tables import BARS
from openbell.streaming.price_ingest import PRICE_TABLE, QUARANTINE_TABLE, start_price_ingest
from openbell.streaming.signals import (ACTION_EVENTS, ORDER_EVENTS, _action_updater, _order_updater, half_up,
                                        start_action_stream, start_order_stream)

UTC = dt.timezone.utc


def scratch(spark) -> str:
    return f"{spark.conf.get('spark.checkpoint.dir')}/stream-test-{uuid.uuid4().hex[:8]}"


def land_bars(spark, folder, rows):
    """rows: (bar_id, day, open, company, landed day)."""
    data = [(bid, dt.datetime.combine(day, dt.time()), op, None, None, None, None, None, None,
             co, dt.datetime.combine(landed, dt.time(20), tzinfo=UTC), "feed_a")
            for bid, day, op, co, landed in rows]
    spark.createDataFrame(data, BARS).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_accepts_late_new_keys_across_restarts(spark):
    root = scratch(spark)
    companies = spark.createDataFrame([("AAA", "A", True)], "short_name string, name string, active boolean")
    holidays = spark.createDataFrame([(dt.date(2021, 1, 1), "New Year")], "day date, name string")

    def run():
        start_price_ingest(spark, f"{root}/landing", lambda: companies, lambda: holidays,
                           f"{root}/prices",
                           f"{root}/quarantine", f"{root}/cp",
                           max_files_per_trigger=1).awaitTermination()

    D = dt.date
    land_bars(spark, f"{root}/landing", [(1, D(2021, 1, 4), 10.0, "AAA", D(2021, 1, 4)),
                                         (2, D(2021, 2, 1), 20.0, "AAA", D(2021, 2, 1))])
    run()
    land_bars(spark, f"{root}/landing", [(3, D(2021, 2, 1), 21.0, "AAA", D(2021, 2, 2)),
                                         (4, D(2021, 1, 5), 11.0, "AAA", D(2021, 2, 2)),
                                         (5, D(2021, 2, 2), 22.0, "AAA", D(2021, 2, 2)),
                                         (6, D(2021, 2, 3), 23.0, "zzz", D(2021, 2, 3))])
    run()
    run()   # nothing new: a restart with no input adds nothing
    rows = sorted((r.date, float(r.open)) for r in
                  spark.read.schema(PRICE_TABLE).parquet(f"{root}/prices").collect())
    assert rows == [(D(2021, 1, 4), 10.0), (D(2021, 1, 5), 11.0), (D(2021, 2, 1), 20.0),
                    (D(2021, 2, 2), 22.0)]
    rejects = spark.read.schema(QUARANTINE_TABLE).parquet(f"{root}/quarantine").collect()
    assert [(r.bar_id, r.reason) for r in rejects] == [(6, "unknown_company")]


def test_ingest_accepts_a_company_listed_while_the_stream_runs(spark):
    root = scratch(spark)
    holidays = spark.createDataFrame([(dt.date(2021, 1, 1),)], "day date")
    batches = []

    def registry():
        batches.append(None)
        names = ["AAA"] if len(batches) == 1 else ["AAA", "BBB"]
        return spark.createDataFrame([(name,) for name in names], "short_name string")

    for bar, day in ((1, 4), (2, 5)):
        land_bars(spark, f"{root}/landing", [(bar, dt.date(2021, 1, day), 10.0, "BBB", dt.date(2021, 1, day))])
    start_price_ingest(spark, f"{root}/landing", registry, lambda: holidays, f"{root}/prices",
                       f"{root}/quarantine", f"{root}/cp", max_files_per_trigger=1).awaitTermination()
    rows = spark.read.schema(PRICE_TABLE).parquet(f"{root}/prices").collect()
    assert [r.date for r in rows] == [dt.date(2021, 1, 5)]


def test_action_stream_skips_holidays_and_reports_late_prices(spark):
    root = scratch(spark)
    D, at = dt.date, dt.datetime(2021, 1, 20, tzinfo=UTC)
    holidays = spark.createDataFrame([(D(2021, 1, 18),)], "day date")

    def run(rows):
        data = [(day, "AAA", Decimal(price), at, bar) for bar, day, price in rows]
        spark.createDataFrame(data, PRICE_TABLE).write.mode("append").parquet(f"{root}/prices")
        start_action_stream(spark, f"{root}/prices", holidays, f"{root}/actions", f"{root}/cp",
                            window=2).awaitTermination()

    run([(1, D(2021, 1, 14), "10.00"), (2, D(2021, 1, 15), "12.00")])
    run([(3, D(2021, 1, 13), "9.00"), (4, D(2021, 1, 19), "14.00")])
    events = spark.read.schema(ACTION_EVENTS).parquet(f"{root}/actions").collect()
    # The forecast of 11 for the 19th misses 14 by 3, so the next one, 13, is lowered to 10.
    assert sorted((r.kind, r.as_of, r.date, r.boosted_prediction, r.action) for r in events) == [
        ("action", D(2021, 1, 15), D(2021, 1, 19), Decimal("11.00"), "sell"),
        ("action", D(2021, 1, 19), D(2021, 1, 20), Decimal("10.00"), "sell"),
        ("late", D(2021, 1, 13), None, None, None)]


def test_order_stream_carries_holdings_and_reports_stale_actions(spark):
    root = scratch(spark)
    D = dt.date

    def land(rows):
        data = [("action", day, "AAA", day - dt.timedelta(days=1), Decimal("1.00"),
                 Decimal("1.00"), act) for day, act in rows]
        spark.createDataFrame(data, ACTION_EVENTS).coalesce(1).write.mode("append").parquet(
            f"{root}/actions")

    def run():
        start_order_stream(spark, f"{root}/actions", f"{root}/orders", f"{root}/outbox",
                           f"{root}/cp").awaitTermination()

    land([(D(2021, 1, 5), "sell"), (D(2021, 1, 6), "buy"), (D(2021, 1, 7), "buy")])
    run()
    land([(D(2021, 1, 6), "sell"), (D(2021, 1, 8), "sell"), (D(2021, 1, 11), "sell")])
    run()
    events = spark.read.schema(ORDER_EVENTS).parquet(f"{root}/orders")
    orders = sorted((r.date, r.action, r.quantity, r.holding_after)
                    for r in events.where(F.col("kind") == "order").collect())
    assert orders == [(D(2021, 1, 6), "buy", 100, 100), (D(2021, 1, 7), "buy", 100, 200),
                      (D(2021, 1, 8), "sell", 200, 0)]
    stale = [r.date for r in events.where(F.col("kind") == "stale").collect()]
    assert stale == [D(2021, 1, 6)]
    assert spark.read.parquet(f"{root}/outbox").count() == 3


def test_state_helpers():
    assert half_up(1005, 10) == 101 and half_up(-1005, 10) == -101 and half_up(4, 8) == 1


class KeptState:
    """What the state store does for one company."""

    exists = False

    def update(self, values):
        self.exists, self.get = True, values


def test_steps_on_whole_batches_match_single_rows():
    """Made-up series, cut into batches of any size, against a loop over their rows."""
    rng = np.random.default_rng(5)
    for size in (1, 7, 200):
        days = np.cumsum(rng.integers(1, 3, 200)) - 3 * (rng.random(200) < 0.1)
        rows = pd.DataFrame({"day": days, "next_day": days + 1, "cents": rng.integers(-300, 900, 200),
                             "landed_at": np.arange(200), "bar_id": 0})
        last, opens, due, residuals, want = None, [], None, [], []
        for day, cents in zip(days.tolist(), rows["cents"].tolist()):
            if last is not None and day <= last:
                want.append((day, True, 0, 0, False))
                continue
            if due and due[0] == day:
                residuals.append(cents - due[1])
            last, opens = day, [*opens, cents][-5:]
            if len(opens) == 5:
                forecast = int(half_up(sum(opens), 5))
                exact = forecast - Fraction(sum(residuals), max(len(residuals), 1))
                rounded = int(abs(exact) + Fraction(1, 2)) * (-1 if exact < 0 else 1)
                want.append((day, False, forecast, rounded, exact > cents))
                due = day + 1, forecast
        batches, state, step = [rows[k:k + size] for k in range(0, 200, size)], KeptState(), _action_updater(5)
        got = pd.concat([out for batch in batches for out in step(("AAA",), [batch], state)])
        columns = ["as_of", "late", "forecast", "boosted", "buy"]
        assert sorted(got[columns].itertuples(index=False, name=None)) == sorted(want)

        holding, last, want = 0, None, []
        actions = pd.DataFrame({"as_of": days - 1, "day": np.sort(days), "buy": rng.random(200) < 0.5})
        for day, buy in zip(actions["day"].tolist(), actions["buy"].tolist()):
            if last is not None and day <= last:
                want.append((day, True))
                continue
            last = day
            if buy or holding:
                want.append((day, False, buy, 100 if buy else holding, holding + 100 if buy else 0))
                holding = want[-1][-1]
        batches, state, step = [actions[k:k + size] for k in range(0, 200, size)], KeptState(), _order_updater(100)
        got = pd.concat([out for batch in batches for out in step(("AAA",), [batch], state)])
        columns = ["date", "stale", "buy", "quantity", "holding_after"]
        assert [row[:2] if row[1] else row for row in got[columns].itertuples(index=False, name=None)] == want
