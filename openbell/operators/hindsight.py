"""Signals as past runs would have given them, with only the prices known by then.

A run of day D works at noon UTC on the day after D and knows the prices whose
winning bar had landed.  A price that came late is missing from the windows, and
from the bias, of every run before its arrival.  How late a price comes has no
bound, so no fixed window frame holds a run's newest forty known prices.  Each
company's series is therefore read once in the order of its runs, inside one group;
a company has at most one price per trading day, which bounds the group.
"""

from __future__ import annotations

import sys
from bisect import insort

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openbell.functions.calendar import utc_day
from openbell.functions.money import cents_of, from_cents
from openbell.operators.calendar import with_next_trading_day
from openbell.operators.forecast import mean_frame
from openbell.operators.prices import WINDOW
from openbell.operators.residuals import SUM_TYPE
from openbell.operators.signals import decide, signals_from_frame
from openbell.session import ship_by_value

# From the start of a day to its run, noon of the next day.
RUN_DELAY = "36 hours"


def _mean_in_cents(values: list[int]) -> int:
    """Mean rounded half up, away from zero as for stored prices."""
    total, n = sum(values), len(values)
    size = (2 * abs(total) + n) // (2 * n)
    return size if total >= 0 else -size


def _seen_by_runs(series: pa.Table) -> pa.Table:
    """One company's forecast, sum of residuals and their count at each run."""
    prices = sorted(zip(*(series.column(name).to_pylist()
                          for name in ("as_of", "forecast_day", "known_from", "cents"))))
    arrivals = iter(sorted((known_from, day, cents) for day, _, known_from, cents in prices))
    arrival = next(arrivals, None)
    known: list[tuple] = []      # by day, so that late prices take their place
    forecasts: dict = {}
    residual_sum = residual_count = 0
    out = []
    for run, forecast_day, known_from, _ in prices:
        while arrival and arrival[0] <= run:
            _, day, cents = arrival
            insort(known, (day, cents))
            if day in forecasts:
                residual_sum += cents - forecasts[day]
                residual_count += 1
            arrival = next(arrivals, None)
        forecast = None
        if known_from <= run and len(known) >= WINDOW:
            forecast = forecasts[forecast_day] = _mean_in_cents([cents for _, cents in known[-WINDOW:]])
        out.append((run, forecast, residual_sum, residual_count))
    days, predicted, sums, counts = zip(*out)
    return pa.table({"company": series.column("company"), "as_of": pa.array(days, pa.date32()),
                     "predicted": pa.array(predicted, pa.int64()), "residuals": pa.array(sums, pa.int64()),
                     "residual_count": pa.array(counts, pa.int64())})


def point_in_time_signals(winners: DataFrame, holidays: DataFrame) -> DataFrame:
    """Every signal of the whole history (``hindsight_action``) beside the one that
    its run could give: ``as_of, date, company, model_predicted,
    boosted_prediction, action, hindsight_action``.

    ``winners`` holds the stored prices with the landing time of their bar.  The
    run's own columns are null where it did not know its day's price, or fewer than
    forty prices.  Bars that land later change only ``hindsight_action``.
    """
    ship_by_value(sys.modules[__name__])
    # The first run after the landing; no run takes a price before its day.
    landed = F.date_add(utc_day(F.col("landed_at") - F.expr(f"INTERVAL {RUN_DELAY}")), 1)
    series = with_next_trading_day(
        winners.select("company", F.col("date").alias("as_of"), F.greatest("date", landed).alias("known_from"),
                       cents_of(F.col("open")).cast("bigint").alias("cents")),
        "as_of", holidays, out="forecast_day")
    seen = series.groupBy("company").applyInArrow(
        _seen_by_runs, "company string, as_of date, predicted bigint, residuals bigint, residual_count bigint")
    known = seen.select("company", "as_of", from_cents(F.col("predicted")).alias("model_predicted"),
                        (F.col("residuals").cast("decimal(23,0)") / 100).cast(SUM_TYPE).alias("residual_sum"),
                        "residual_count")
    afterwards = signals_from_frame(mean_frame(winners, holidays)).select(
        "company", "as_of", "date", "last_open", F.col("action").alias("hindsight_action"))
    missed = F.col("model_predicted").isNull()
    return decide(afterwards.join(known, ["company", "as_of"])).select(
        "as_of", "date", "company", "model_predicted", "boosted_prediction",
        F.when(~missed, F.col("action")).alias("action"), "hindsight_action")
