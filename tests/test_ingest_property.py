"""Ingest against a plain-Python statement of its rules, on random bars.

The bars are made up for the test: random tickers (some unregistered, some
padded or lower case), opens including null, NaN, infinities, half cents and
out-of-range values, weekend and holiday days, repeated keys and copies.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from openbell.operators import ingest as ing

REGISTERED = ["AAA", "BBB.B"]
HOLIDAY = dt.date(2021, 1, 6)
UTC = dt.timezone.utc

opens = st.one_of(
    st.none(), st.just(float("nan")), st.just(float("inf")), st.just(-float("inf")),
    st.just(1e13), st.just(9999999999999.99), st.just(1.005), st.just(-2.345),
    st.floats(min_value=-1000, max_value=1000, allow_nan=False).map(lambda x: round(x, 3)))
bars = st.lists(st.tuples(
    st.integers(min_value=0, max_value=12),                      # bar_id (copies repeat it)
    st.integers(min_value=0, max_value=9),                       # day offset
    opens,
    st.sampled_from(REGISTERED + ["aaa", " AAA", "ZZZ", None]),  # ticker as sent
    st.integers(min_value=0, max_value=5000),                    # landing minute
), min_size=1, max_size=25)


def expected_prices(rows):
    cents = {}
    for bid, day, op, co, minute in rows:
        if op is None or math.isnan(op) or math.isinf(op):
            continue
        c = Decimal(repr(op)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        if abs(c) >= Decimal("1e13") or co not in REGISTERED:
            continue
        if day.weekday() >= 5 or day == HOLIDAY:
            continue
        key = (day, co)
        if key not in cents or (minute, bid) < cents[key][0]:
            cents[key] = ((minute, bid), c)
    return sorted((d, co, c) for (d, co), (_, c) in cents.items())


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(bars)
def test_ingest_matches_rules(spark, raw):
    # One row per bar_id: a repeated id must be an exact copy.
    first = {}
    for bid, off, op, co, minute in raw:
        first.setdefault(bid, (bid, off, op, co, minute))
    rows = [first[bid] for bid, *_ in raw]
    start = dt.date(2021, 1, 4)
    typed = [(bid, start + dt.timedelta(days=off), op, co, minute) for bid, off, op, co, minute in rows]
    data = [(bid, dt.datetime.combine(day, dt.time()), op, co,
             dt.datetime(2021, 1, 4, tzinfo=UTC) + dt.timedelta(minutes=m), "feed_a")
            for bid, day, op, co, m in typed]
    df = spark.createDataFrame(data, "bar_id bigint, date timestamp_ntz, open double, "
                                     "company string, landed_at timestamp, source string")
    companies = spark.createDataFrame([(c, c, True) for c in REGISTERED],
                                      "short_name string, name string, active boolean")
    holidays = spark.createDataFrame([(HOLIDAY, None)], "day date, name string")
    got = sorted((r.date, r.company, r.open)
                 for r in ing.price_ingest(df, companies, holidays).collect())
    assert got == expected_prices(typed)
    rejected = {r.bar_id for r in ing.bar_quarantine(df, companies, holidays).collect()}
    valid = {r.bar_id for r in ing.valid_bars(df, companies, holidays).collect()}
    assert rejected.isdisjoint(valid) and rejected | valid == {r[0] for r in typed}
