"""Jobs on stored tables and accounts against plain loops over the landed tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict, deque
from decimal import Decimal

import pytest

from openbell.plans import forecasting, jobs, stored, trading
from tests import plain

LAST_RUN = dt.datetime(2024, 6, 1, 12, tzinfo=plain.UTC)
FOLDERS = ["odd", "sf0.001"]


@pytest.fixture(params=FOLDERS)
def base(request, data_root):
    return os.path.join(data_root, request.param)


def settled(base, until=None):
    """Stored prices and predictions after the bars landed from LAST_RUN on."""
    prices = {(row["date"], row["company"]): row["open"] for row in plain.rows(base, "stored_prices")}
    new = {key: value for key, (value, _) in plain.ingested(base, LAST_RUN, until).items() if key not in prices}
    predictions = {}
    for row in plain.rows(base, "stored_predictions"):
        key = row["date"], row["company"]
        residual = new[key] - row["model_predicted"] if key in new else row["residual"]
        predictions[key] = (row["model_predicted"], residual)
    return prices | new, predictions


def trades(base):
    """``(side, date, company, shares, price)`` of all ledger rows, price None where unfilled."""
    fills = {(row["side"], row["date"], row["company"]): row["price"] for row in plain.rows(base, "trade_fills")}
    return [(side, row["date"], row["company"], row["num_shares"], fills.get((side, row["date"], row["company"])))
            for side in ("buy", "sell") for row in plain.rows(base, f"{side}_trades")]


def test_new_prices_settle_predictions(spark, base):
    _, predictions = settled(base)
    got = stored.settle_predictions(spark, base).collect()
    assert {(row.date, row.company): (row.model_predicted, row.residual) for row in got} == predictions
    assert len(got) == len(predictions)


def test_company_state(spark, base):
    prices, predictions = settled(base)
    held = defaultdict(int)
    for side, _, company, shares, _ in trades(base):
        held[company] += shares if side == "buy" else -shares
    opens = plain.series(prices)
    got = {row.company: row for row in stored.company_state(spark, base).collect()}
    assert set(got) == {row["short_name"] for row in plain.rows(base, "companies")}
    for company, row in got.items():
        own = opens.get(company, [])
        residuals = [r for (_, c), (_, r) in predictions.items() if c == company and r is not None]
        assert (row.n_prices, row.last_date) == (len(own), own[-1][0] if own else None)
        assert row.recent_opens == [value for _, value in own[:-41:-1]]
        assert (row.residual_sum, row.residual_count, row.holding) == (sum(residuals), len(residuals), held[company])


def test_daily_run_on_stored_tables(spark, base):
    day = dt.date(2024, 6, 3)
    prices, predictions = settled(base, dt.datetime(2024, 6, 4, 12, tzinfo=plain.UTC))
    opens = plain.series({key: value for key, value in prices.items() if key[0] <= day})
    due = {company: own for company, own in opens.items() if own[-1][0] == day and len(own) >= 40}
    got = {row.company: row for row in stored.daily_run_stored(spark, base).collect()}
    assert set(got) == set(due)
    for company, row in got.items():
        known = [r for (d, c), (_, r) in predictions.items() if c == company and r is not None and d <= day]
        bias = sum(known) / len(known) if known else Decimal(0)
        held = sum(shares if side == "buy" else -shares
                   for side, date, c, shares, _ in trades(base) if c == company and date < day)
        assert (row.as_of, row.date, row.last_open) == (day, dt.date(2024, 6, 4), due[company][-1][1])
        assert row.bias == pytest.approx(float(bias)) and row.holding == held
        assert abs(row.boosted_prediction - (row.model_predicted - bias)) <= Decimal("0.005")
        assert row.action == ("buy" if row.model_predicted - bias > row.last_open else "sell")
        assert row.quantity == (100 if row.action == "buy" else max(held, 0))


def contents(store):
    names = ["prices", "bar_quarantine", "predictions", "state", "daily_results", "actions", "order_outbox",
             "buy_trades", "sell_trades"]
    return {name: sorted(map(str, store.read(name).collect())) for name in names}


def test_daily_runs_repair_and_repeat(spark, data_root, monkeypatch):
    base = os.path.join(data_root, "sf0.001")
    days = [("2024-06-03", "2024-06-04 12:00:00"), ("2024-06-04", "2024-06-05 12:00:00")]

    def run(store, failing=None):
        jobs.adopt_tables(spark, base, store, stored.LAST_RUN)
        for day, until in days:
            if failing:
                with monkeypatch.context() as patch:
                    patch.setattr(*failing)
                    with pytest.raises(ZeroDivisionError):
                        jobs.run_daily(spark, base, store, day, landed_until=until)
            jobs.run_daily(spark, base, store, day, landed_until=until)
        return contents(store)

    def dies(*args, **kwargs):
        raise ZeroDivisionError

    store = stored.new_store(spark)
    whole = run(store)
    assert len(whole["daily_results"]) > 0
    for day, until in days:
        jobs.run_daily(spark, base, store, day, landed_until=until)
    assert contents(store) == whole
    # Cut off after the prices, before the commit, and before the orders are booked.
    for place in ((jobs.rs, "update_residuals", dies), (jobs.st, "merge_states", dies), (jobs, "book_orders", dies)):
        assert run(stored.new_store(spark), place) == whole
    # The state that grew day by day is that of all rows.
    grown = sorted(map(str, store.read("state").collect()))
    jobs.build_state(store)
    assert sorted(map(str, store.read("state").collect())) == grown


def test_settlement_rewrites_only_months_with_new_prices(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    store = stored.new_store(spark)
    jobs.adopt_tables(spark, base, store, stored.LAST_RUN)
    before = store.committed().parts
    jobs.settle_new_prices(spark, base, store, "2024-06-04 12:00:00")
    after = store.committed().parts
    new = plain.ingested(base, LAST_RUN, dt.datetime(2024, 6, 4, 12, tzinfo=plain.UTC))
    changed = {part.removeprefix("predictions/") for part in after if after[part] != before.get(part)}
    assert changed and changed <= {f"{day:%Y-%m}" for day, _ in new} and len(changed) < len(after)


def test_account_history(spark, base):
    prices = {key: value for key, (value, _) in plain.ingested(base).items()}
    rows, got = trades(base), trading.account_history(spark, base).collect()
    first = min(date for _, date, _, _, price in rows if price is not None)
    days = sorted({day for day, _ in prices if day >= first})
    assert sorted(row.date for row in got) == days
    by_day, opens = {row.date: row for row in got}, plain.series(prices)
    for day in days[::97] + days[-1:]:
        cash, held, unfilled = Decimal(1000), defaultdict(int), 0
        for side, date, company, shares, price in rows:
            if date <= day and price is None:
                unfilled += 1
            elif date <= day:
                sign = 1 if side == "buy" else -1
                cash -= sign * shares * price
                held[company] += sign * shares
        value = sum(shares * next((v for d, v in reversed(opens.get(company, [])) if d <= day), 0)
                    for company, shares in held.items())
        assert tuple(by_day[day]) == (day, cash, value, cash + value, unfilled)


def test_realized_profits(spark, base):
    lots, want = defaultdict(deque), []
    for side, date, company, shares, price in sorted(trades(base), key=lambda row: (row[1], row[0])):
        if price is None or shares <= 0:
            continue
        if side == "buy":
            lots[company].append([shares, price, date])
            continue
        left, cost, oldest = shares, Decimal(0), None
        while left and lots[company]:
            lot = lots[company][0]
            oldest = oldest or lot[2]
            taken = min(left, lot[0])
            left, lot[0], cost = left - taken, lot[0] - taken, cost + taken * lot[1]
            if not lot[0]:
                lots[company].popleft()
        matched = shares - left
        want.append((date, company, shares, price, matched, cost, matched * price - cost, oldest))
    assert sorted(map(tuple, trading.realized_profits(spark, base).collect()), key=str) == sorted(want, key=str)


def test_strategy_backtest_sorts_once(spark, base):
    plan = trading.strategy_backtest(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1


def test_strategy_backtest(spark, base):
    opens = plain.series({(row["date"], row["company"]): row["open"] for row in plain.rows(base, "stored_prices")})
    forecasts = defaultdict(list)
    for row in sorted(plain.rows(base, "stored_predictions"), key=lambda row: row["date"]):
        forecasts[row["company"]].append((row["date"], row["model_predicted"], row["residual"]))
    want = {}
    for company, own in forecasts.items():
        for sign in (-1, 1):
            n_buys = n_sells = holding = signals = 0
            paid = received = Decimal(0)
            past, errors = [], []
            for day, forecast, residual in own:
                last = next((value for date, value in reversed(opens.get(company, [])) if date < day), None)
                bias = sum(past) / len(past) if past else Decimal(0)
                if last is not None:
                    signals += 1
                    boosted = forecast + sign * bias
                    if boosted > last:
                        n_buys, paid, holding = n_buys + 1, paid + 100 * last, holding + 100
                    elif holding > 0:
                        n_sells, received, holding = n_sells + 1, received + holding * last, 0
                    if residual is not None:
                        errors.append(abs(forecast + residual - boosted))
                if residual is not None:
                    past.append(residual)
            if signals:
                want[company, sign] = (n_buys, n_sells, paid, received, holding,
                                       received - paid + holding * opens[company][-1][1],
                                       pytest.approx(float(sum(errors) / len(errors))) if errors else None)
    got = {tuple(row[:2]): tuple(row[2:]) for row in trading.strategy_backtest(spark, base).collect()}
    assert got == want


def mean_signals(own, closed):
    """``as_of -> (forecast, boosted, action)`` of a company's opens in date order."""
    forecasts, out = {}, {}
    for k, (day, value) in enumerate(own):
        if k < 39:
            continue
        forecast = plain.cents(sum(v for _, v in own[k - 39:k + 1]) / 40)
        errors = [v - forecasts[d] for d, v in own[:k + 1] if d in forecasts]
        boosted = forecast - (sum(errors) / len(errors) if errors else Decimal(0))
        forecasts[plain.next_trading_day(day, closed)] = forecast
        out[day] = (forecast, boosted, "buy" if boosted > value else "sell")
    return out


def test_signals_with_the_prices_known_to_each_run(spark, base):
    prices, closed = plain.ingested(base), plain.closed_days(base)
    arrived = defaultdict(dict)
    for (day, company), (value, landed) in prices.items():
        arrived[company][day] = (value, landed)
    got = defaultdict(dict)
    for row in forecasting.point_in_time_signals(spark, base).collect():
        assert row.date == plain.next_trading_day(row.as_of, closed)
        got[row.company][row.as_of] = row
    late = 0
    for company, own in arrived.items():
        hindsight = mean_signals(sorted((day, value) for day, (value, _) in own.items()), closed)
        assert {day: row.hindsight_action for day, row in got[company].items()} == {
            day: action for day, (_, _, action) in hindsight.items()}
        forecasts = {}
        for run in sorted(own):
            noon = dt.datetime.combine(run + dt.timedelta(days=1), dt.time(12), plain.UTC)
            known = sorted((day, value) for day, (value, landed) in own.items() if day <= run and landed < noon)
            want = (None, None, None)
            if len(known) >= 40 and known[-1][0] == run:
                forecast = plain.cents(sum(value for _, value in known[-40:]) / 40)
                errors = [value - forecasts[day] for day, value in known if day in forecasts]
                boosted = forecast - (sum(errors) / len(errors) if errors else Decimal(0))
                forecasts[plain.next_trading_day(run, closed)] = forecast
                want = (forecast, plain.cents(boosted), "buy" if boosted > known[-1][1] else "sell")
            if run in hindsight:
                row = got[company][run]
                assert (row.model_predicted, row.boosted_prediction, row.action) == want
                late += want[0] != hindsight[run][0]
            else:
                assert want[0] is None
    assert late


def test_store_audit(spark, base):
    names, closed = {row["short_name"] for row in plain.rows(base, "companies")}, plain.closed_days(base)
    prices = {(row["date"], row["company"]): row["open"] for row in plain.rows(base, "stored_prices")}
    predictions = {(row["date"], row["company"]): row for row in plain.rows(base, "stored_predictions")}
    want = []
    for company, own in plain.series(prices).items():
        want += [("stored_prices", day, company, "no_forecast") for day, _ in own[39:]
                 if (plain.next_trading_day(day, closed), company) not in predictions]
    for table, keys in (("stored_prices", prices), ("stored_predictions", predictions)):
        want += [(table, day, c, "unknown_company") for day, c in keys if c not in names]
        want += [(table, day, c, "not_trading_day") for day, c in keys if day.weekday() >= 5 or day in closed]
    for (day, c), row in predictions.items():
        actual = (day, c) in prices and prices[day, c] - row["model_predicted"]
        if row["residual"] is None and (day, c) in prices:
            want.append(("stored_predictions", day, c, "residual_missing"))
        elif row["residual"] is not None and (actual is False or actual != row["residual"]):
            want.append(("stored_predictions", day, c, "residual_wrong"))
    for side, day, c, _, price in trades(base):
        want += [(f"{side}_trades", day, c, "unfilled")] * (price is None)
        want += [(f"{side}_trades", day, c, "unknown_company")] * (c not in names)
    assert sorted(map(tuple, stored.store_audit(spark, base).collect())) == sorted(want)


def test_listings_are_ordered(spark, base):
    listed = [tuple(row) for row in stored.predictions_newest_first(spark, base).collect()]
    rows = plain.rows(base, "stored_predictions")
    rows.sort(key=lambda row: (-row["date"].toordinal(), row["company"].encode()))
    assert listed == [(row["date"], row["company"], row["model_predicted"], row["residual"]) for row in rows]
    actions = trading.actions_newest_first(spark, base).collect()
    keys = [(-row.date.toordinal(), row.company.encode()) for row in actions]
    assert keys == sorted(keys) and len(keys) == len(set(keys)) > 0
