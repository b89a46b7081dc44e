"""Plain-Python readings of the landed tables, for tests that compare jobs with loops."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

CENT = Decimal("0.01")
UTC = dt.timezone.utc


def rows(base: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def cents(value: Decimal) -> Decimal:
    return value.quantize(CENT, rounding=ROUND_HALF_UP)


def closed_days(base: str) -> set[dt.date]:
    return {row["day"] for row in rows(base, "holidays") if row["day"]}


def next_trading_day(day: dt.date, closed: set[dt.date]) -> dt.date:
    day += dt.timedelta(days=1)
    while day.weekday() >= 5 or day in closed:
        day += dt.timedelta(days=1)
    return day


def ingested(base: str, since: dt.datetime | None = None, until: dt.datetime | None = None) -> dict:
    """``(date, company) -> (open, landed_at)`` of the bars landed in [since, until)."""
    names, closed, best = {row["short_name"] for row in rows(base, "companies")}, closed_days(base), {}
    for bar in rows(base, "bars"):
        landed, value, day = bar["landed_at"], bar["open"], bar["date"].date()
        landed = landed if landed.tzinfo else landed.replace(tzinfo=UTC)
        if since and landed < since or until and landed >= until:
            continue
        if value is None or not math.isfinite(value) or bar["company"] not in names or day.weekday() >= 5 or day in closed:
            continue
        value = cents(Decimal(repr(value)))
        order = (landed, bar["bar_id"])
        if abs(value) < Decimal("1e13") and ((day, bar["company"]) not in best or order < best[day, bar["company"]][1]):
            best[day, bar["company"]] = (value, order)
    return {key: (value, order[0]) for key, (value, order) in best.items()}


def series(prices: dict) -> dict[str, list[tuple[dt.date, Decimal]]]:
    """Each company's opens in date order."""
    out = defaultdict(list)
    for (day, company), value in sorted(prices.items()):
        out[company].append((day, value))
    return out
