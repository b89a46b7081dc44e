"""Small hand-built cases for the rules the jobs must keep.

Every ticker, price, holiday and ledger row below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from openbell.functions.money import to_cents
from openbell.operators import calendar as cal
from openbell.operators import ingest as ing
from openbell.operators import ledger as lg
from openbell.operators import orders as od
from openbell.operators import prices as px
from openbell.operators import signals as sg

D = dt.date
UTC = dt.timezone.utc


def bars_df(spark, rows):
    """rows: (bar_id, day, open, company, landed minutes after day start)."""
    data = [(bid, dt.datetime.combine(day, dt.time()), op, co,
             dt.datetime.combine(day, dt.time(18), tzinfo=UTC) + dt.timedelta(minutes=m), "feed_a")
            for bid, day, op, co, m in rows]
    return spark.createDataFrame(
        data, "bar_id bigint, date timestamp_ntz, open double, company string, "
              "landed_at timestamp, source string")


def companies_df(spark, names):
    return spark.createDataFrame([(n, n, True) for n in names],
                                 "short_name string, name string, active boolean")


def holidays_df(spark, days):
    return spark.createDataFrame([(d, None) for d in days], "day date, name string")


def prices_df(spark, company, opens, start=D(2021, 1, 4)):
    """Consecutive weekdays from ``start`` with the given opens."""
    rows, day = [], start
    for o in opens:
        while day.weekday() >= 5:
            day += dt.timedelta(days=1)
        rows.append((day, company, Decimal(str(o)).quantize(Decimal("0.01"))))
        day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, "date date, company string, open decimal(15,2)")


def test_insert_rules(spark):
    companies = companies_df(spark, ["AAA"])
    holidays = holidays_df(spark, [])
    stored = bars_df(spark, [(1, D(2021, 1, 4), 10.00, "AAA", 0)])
    incoming = bars_df(spark, [
        (2, D(2021, 1, 4), 99.00, "AAA", 10),      # key taken: skipped
        (3, D(2021, 1, 5), 10.125, "AAA", 11),     # stored as 10.13
        (4, D(2021, 1, 5), 11.00, "AAA", 12),      # later in the batch: skipped
        (5, D(2021, 1, 6), None, "AAA", 13),       # rejected: null
        (6, D(2021, 1, 6), 12.00, "AAA", 14),      # stored: a reject takes no key
        (7, D(2021, 1, 6), 12.00, "ZZZ", 15),      # rejected: unknown company
        (8, D(2021, 1, 7), 1e14, "AAA", 16),       # rejected: out of range
    ])
    target = ing.price_ingest(stored, companies, holidays)
    new = ing.insert_if_absent(target, ing.price_ingest(incoming, companies, holidays))
    got = sorted((r.date, r.open) for r in new.collect())
    assert got == [(D(2021, 1, 5), Decimal("10.13")), (D(2021, 1, 6), Decimal("12.00"))]
    reasons = {r.bar_id: r.reason for r in
               ing.bar_quarantine(incoming, companies, holidays).collect()}
    assert reasons == {5: "null_open", 7: "unknown_company", 8: "out_of_range"}
    again = ing.insert_if_absent(target.unionByName(new),
                                 ing.price_ingest(incoming, companies, holidays))
    assert again.count() == 0


def test_rounding_from_shortest_text(spark):
    df = spark.createDataFrame([(1.005,), (10.125,), (-2.345,), (float("nan"),),
                                (1e13,), (9999999999999.99,), (float("-inf"),), (0.0,)],
                               "x double")
    got = [r[0] for r in df.select(to_cents(F.col("x"))).collect()]
    assert got == [Decimal("1.01"), Decimal("10.13"), Decimal("-2.35"), None, None,
                   Decimal("9999999999999.99"), None, Decimal("0.00")]


def test_scaled_windows(spark):
    p = prices_df(spark, "AAA", range(1, 41))
    rows = px.scaled_windows(p).collect()
    assert len(rows) == 1
    assert rows[0].lo == 1 and rows[0].hi == 40
    assert rows[0].x[0] == pytest.approx(1.0) and rows[0].x[-1] == 0.0
    assert rows[0].x[1] == pytest.approx(38 / 39, rel=1e-6)
    assert px.scaled_windows(prices_df(spark, "AAA", range(1, 40))).count() == 0
    two = px.scaled_windows(prices_df(spark, "AAA", list(range(1, 41)) + [1000]))
    got = sorted((r.lo, r.hi) for r in two.collect())
    assert got == [(1.0, 40.0), (2.0, 1000.0)]
    flat = px.scaled_windows(prices_df(spark, "AAA", [5.0] * 40)).collect()[0]
    assert list(flat.x) == [0.0] * 40
    short = sorted(px.scaled_windows(prices_df(spark, "AAA", [10, 20, 15, 30]), n=3).collect(),
                   key=lambda r: r.as_of)
    assert [list(r.x) for r in short] == [[0.5, 1.0, 0.0],
                                         pytest.approx([1.0, 0.0, 1 / 3])]


@pytest.mark.parametrize("run_day,closed,expected", [
    (D(2021, 1, 4), [], D(2021, 1, 5)),
    (D(2021, 1, 8), [], D(2021, 1, 11)),
    (D(2021, 1, 4), [D(2021, 1, 5)], D(2021, 1, 6)),
    (D(2021, 1, 4), [D(2021, 1, 5), D(2021, 1, 6)], D(2021, 1, 7)),
    (D(2021, 1, 6), [D(2021, 1, 7)], D(2021, 1, 8)),
    (D(2021, 1, 7), [], D(2021, 1, 8)),
    (D(2021, 1, 6), [D(2021, 1, 7), D(2021, 1, 8)], D(2021, 1, 11)),
    (D(2021, 1, 14), [D(2021, 1, 18)], D(2021, 1, 15)),
    (D(2021, 1, 15), [D(2021, 1, 18)], D(2021, 1, 19)),
])
def test_next_trading_day(spark, run_day, closed, expected):
    # One far-away listing keeps the holiday table non-empty.
    holidays = holidays_df(spark, closed + [D(2030, 1, 1)])
    df = spark.createDataFrame([(run_day,)], "d date")
    got = cal.with_next_trading_day(df, "d", holidays).collect()[0].next_trading_day
    assert got == expected


def test_calendar_beyond_listed_holidays(spark):
    holidays = holidays_df(spark, [D(2021, 1, 1)])
    rows = cal.trading_calendar(holidays, "2021-01-01", "2021-03-31").collect()
    by_day = {r.day: r for r in rows}
    assert not by_day[D(2021, 1, 1)].is_trading
    assert by_day[D(2020 + 1, 1, 1)].next_trading_day == D(2021, 1, 4)
    assert by_day[D(2021, 3, 26)].next_trading_day == D(2021, 3, 29)
    assert by_day[D(2021, 3, 27)].weekday == 6


def _signal_frame(spark, rows):
    """rows: (forecast date, model_predicted, residual, last_open)."""
    data = [(d, "AAA", d - dt.timedelta(days=1), Decimal(mp),
             None if r is None else Decimal(r), Decimal(lo)) for d, mp, r, lo in rows]
    return spark.createDataFrame(
        data, "date date, company string, as_of date, model_predicted decimal(15,2), "
              "residual decimal(15,2), last_open decimal(15,2)")


@pytest.mark.parametrize("forecast,boosted,action", [
    ("11.00", "10.60", "sell"), ("11.10", "10.70", "sell"), ("11.11", "10.71", "buy")])
def test_signal_boost_and_tie(spark, forecast, boosted, action):
    frame = _signal_frame(spark, [
        (D(2021, 1, 4), "10.00", "0.50", "10.00"),
        (D(2021, 1, 5), "10.40", "0.30", "10.50"),
        (D(2021, 1, 6), forecast, None, "10.70"),
    ])
    out = sg.decide(sg.with_running_bias(frame)).where(F.col("date") == D(2021, 1, 6)).collect()[0]
    assert (out.boosted_prediction, out.action) == (Decimal(boosted), action)


def test_signal_compares_before_rounding(spark):
    frame = _signal_frame(spark, [
        (D(2021, 1, 4), "10.00", "-0.01", "10.00"),
        (D(2021, 1, 5), "10.00", "0.00", "10.00"),
        (D(2021, 1, 6), "10.00", "0.00", "10.00"),
        (D(2021, 1, 7), "10.00", None, "10.00"),
    ])
    out = sg.decide(sg.with_running_bias(frame)).where(F.col("date") == D(2021, 1, 7)).collect()[0]
    assert (out.boosted_prediction, out.action) == (Decimal("10.00"), "buy")


def test_first_forecast_has_no_bias(spark):
    frame = _signal_frame(spark, [(D(2021, 1, 4), "11.00", None, "10.70")])
    out = sg.decide(sg.with_running_bias(frame)).collect()[0]
    assert (out.boosted_prediction, out.action) == (Decimal("11.00"), "buy")


def test_trailing_lookback(spark):
    from openbell.operators.residuals import running_bias, trailing_bias
    rows = [(D(2000, 1, 1) + dt.timedelta(days=i), "AAA", Decimal("1.00"),
             Decimal("10.00") if i < 20 else Decimal("0.00"), D(2000, 1, 1))
            for i in range(201)]
    settled = spark.createDataFrame(rows, "date date, company string, model_predicted "
                                    "decimal(15,2), residual decimal(15,2), as_of date")
    last = D(2000, 1, 1) + dt.timedelta(days=200)
    assert running_bias(settled).where(F.col("date") == last).collect()[0].bias == 1.0
    assert trailing_bias(settled).where(F.col("date") == last).collect()[0].bias == 0.0


def _ledger(spark, rows):
    return spark.createDataFrame(rows, "date date, company string, num_shares bigint")


def test_positions(spark):
    d = D(2021, 1, 4)
    buys = _ledger(spark, [(d, "AAA", 100), (d + dt.timedelta(1), "AAA", 100), (d, "BBB", 10),
                           (d, "CCC", 100)])
    sells = _ledger(spark, [(d, "AAA", 50), (d, "CCC", 100), (d, "DDD", 20)])
    inner = {r.company: r.num_shares for r in lg.current_shares(buys, sells).collect()}
    full = {r.company: r.num_shares for r in lg.positions(buys, sells).collect()}
    assert inner == {"AAA": 150, "CCC": 0}
    assert full == {"AAA": 150, "BBB": 10, "CCC": 0, "DDD": -20}


def test_cash(spark):
    d = D(2021, 1, 4)
    prices = spark.createDataFrame([(d, "AAA", Decimal("2.00")),
                                    (d + dt.timedelta(1), "AAA", Decimal("2.50"))],
                                   "date date, company string, open decimal(15,2)")
    buys = _ledger(spark, [(d, "AAA", 100)])
    sells = _ledger(spark, [(d + dt.timedelta(1), "AAA", 100), (d + dt.timedelta(5), "AAA", 1)])
    out = lg.cash_balance(buys, sells, prices).collect()[0]
    assert (out.cash, out.priced_rows, out.unpriced_rows) == (Decimal("1050.00"), 2, 1)
    hist = [r.cash for r in lg.cash_history(buys, sells, prices).orderBy("date").collect()]
    assert hist == [Decimal("800.00"), Decimal("1050.00")]


@pytest.mark.parametrize("opening,expected", [
    (0, [(0, 0), (100, 100), (100, 200), (200, 0), (0, 0), (100, 100), (100, 0)]),
    (30, [(30, 0), (100, 100), (100, 200), (200, 0), (0, 0), (100, 100), (100, 0)]),
    (-250, [(0, -250), (100, -150), (100, -50), (0, -50), (0, -50), (100, 50), (50, 0)]),
])
def test_order_sizing(spark, opening, expected):
    actions = ["sell", "buy", "buy", "sell", "sell", "buy", "sell"]
    signals = spark.createDataFrame(
        [(D(2021, 1, 4) + dt.timedelta(days=i), "AAA", a) for i, a in enumerate(actions)],
        "date date, company string, action string")
    opening_df = spark.createDataFrame([("AAA", opening)], "company string, num_shares bigint")
    sized = od.size_orders(signals, opening=opening_df).orderBy("date").collect()
    assert [(r.quantity, r.holding_after) for r in sized] == expected


def brute_force_orders(actions, lot=100):
    holding, out = 0, []
    for a in actions:
        if a == "buy":
            holding += lot
            out.append((lot, holding))
        elif holding > 0:
            out.append((holding, 0))
            holding = 0
    return out


def test_order_sizing_matches_a_loop(spark):
    import random
    rng = random.Random(7)
    rows, expected = [], {}
    for c in range(20):
        acts = [rng.choice(["buy", "sell"]) for _ in range(rng.randint(0, 60))]
        expected[f"C{c}"] = brute_force_orders(acts)
        rows += [(D(2020, 1, 1) + dt.timedelta(days=i), f"C{c}", a) for i, a in enumerate(acts)]
    signals = spark.createDataFrame(rows, "date date, company string, action string")
    sized = od.size_orders(signals).where("quantity > 0").orderBy("company", "date").collect()
    got = {}
    for r in sized:
        got.setdefault(r.company, []).append((r.quantity, r.holding_after))
    assert got == {k: v for k, v in expected.items() if v}


@pytest.mark.parametrize("days,expected", [
    (0, []), (1, []), (2, [(D(2021, 1, 5), D(2021, 1, 6))]),
    (4, [(D(2021, 1, 4), D(2021, 1, 6)), (D(2021, 1, 5), D(2021, 1, 6))]),
])
def test_upcoming_holidays_bounds(spark, days, expected):
    holidays = holidays_df(spark, [D(2021, 1, 6), D(2021, 1, 6)])
    got = sorted((r.run_day, r.holiday) for r in
                 cal.upcoming_holidays(holidays, "2021-01-01", "2021-01-10", days).collect())
    assert got == expected


def test_empty_calendar_range(spark):
    holidays = holidays_df(spark, [D(2021, 1, 6)])
    assert cal.trading_calendar(holidays, "2021-02-01", "2021-01-01").count() == 0
    assert cal.trading_calendar(holidays, "2021-02-01", "2021-02-01").count() == 1


def test_missing_open_sells(spark):
    data = [(D(2021, 1, 5), "AAA", D(2021, 1, 4), Decimal("11.00"), None, None)]
    frame = spark.createDataFrame(
        data, "date date, company string, as_of date, model_predicted decimal(15,2), "
              "residual decimal(15,2), last_open decimal(15,2)")
    out = sg.decide(sg.with_running_bias(frame)).collect()[0]
    assert (out.boosted_prediction, out.action) == (Decimal("11.00"), "sell")
