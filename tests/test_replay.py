"""The windowed replay of daily trading against running the days one by one."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from openbell.plans import forecasting, prices, trading
from openbell.sources.tables import Tables


def replay_by_loop(signals, buys, sells, run_days, lot=100):
    ledgers = {"buy": dict(((d, c), n) for d, c, n in buys),
               "sell": dict(((d, c), n) for d, c, n in sells)}
    out = []
    for run in run_days:
        made = [s for s in signals if s[2] <= run]
        if not made:
            continue
        newest = max(s[0] for s in made)
        held = defaultdict(int)
        for (d, c), n in ledgers["buy"].items():
            if d < run:
                held[c] += n
        for (d, c), n in ledgers["sell"].items():
            if d < run:
                held[c] -= n
        for date, company, _as_of, action in made:
            if date != newest:
                continue
            before = held[company]
            qty = lot if action == "buy" else max(before, 0)
            if qty <= 0:
                continue
            out.append((run, company, action, qty, before))
            ledgers[action].setdefault((run, company), qty)
    return sorted(out)


@pytest.mark.parametrize("folder,start,end", [("sf0.001", "2024-01-02", "2024-12-31"),
                                             ("odd", "2023-06-01", "2023-09-30")])
def test_replay_matches_day_by_day(spark, data_root, folder, start, end):
    base = os.path.join(data_root, folder)
    t = Tables(spark, base)
    signals = [(r.date, r.company, r.as_of, r.action) for r in
               forecasting.signals_mean_model(spark, base).collect()]
    buys = [tuple(r) for r in t.buy_trades().collect()]
    sells = [tuple(r) for r in t.sell_trades().collect()]
    days = [r.day for r in prices.trading_calendar(spark, base, start, end).collect()
            if r.is_trading]
    expected = replay_by_loop(signals, buys, sells, sorted(days))
    got = sorted(tuple(r) for r in trading.daily_replay(spark, base, start, end).collect())
    assert got == expected


def test_daily_trade_is_one_replayed_day(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    one = {tuple(r) for r in trading.daily_trade(spark, base, "2024-06-03").collect()}
    replayed = {(r.company, r.action, r.quantity, r.holding_before)
                for r in trading.daily_replay(spark, base, "2024-06-03", "2024-06-03").collect()}
    assert one == replayed and one
    assert dt.date(2024, 6, 3).weekday() == 0
