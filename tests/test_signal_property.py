"""Boosted predictions and actions against exact rational arithmetic.

Forecasts, residuals and opens are made up for the test, with many ties and
half-cent cases.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from openbell.operators import signals as sg

cents = st.integers(min_value=-3000, max_value=3000)
series = st.lists(st.tuples(cents, st.one_of(st.none(), st.integers(-300, 300)), cents),
                  min_size=1, max_size=30)


def half_up(q: Fraction) -> int:
    mag = (abs(q) * 2 + 1) // 2
    return int(-mag if q < 0 else mag)


def expected(rows):
    out, total, count = [], Fraction(0), 0
    for forecast, residual, last_open in rows:
        bias = total / count if count else Fraction(0)
        boosted = Fraction(forecast) - bias
        out.append((half_up(boosted), "buy" if boosted > last_open else "sell"))
        if residual is not None:
            total += residual
            count += 1
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(series)
def test_decide_is_exact(spark, rows):
    start = dt.date(2020, 1, 1)
    money = lambda c: None if c is None else Decimal(c).scaleb(-2)
    data = [(start + dt.timedelta(days=i + 1), "AAA", start + dt.timedelta(days=i),
             money(f), money(r), money(o)) for i, (f, r, o) in enumerate(rows)]
    frame = spark.createDataFrame(
        data, "date date, company string, as_of date, model_predicted decimal(15,2), "
              "residual decimal(15,2), last_open decimal(15,2)")
    got = [(int(r.boosted_prediction.scaleb(2)), r.action) for r in
           sg.decide(sg.with_running_bias(frame)).orderBy("date").collect()]
    assert got == expected(rows)
