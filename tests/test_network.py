"""The batched network pass against a plain step-by-step evaluation."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
import os

import numpy as np
import pytest

from openbell.functions.network import TENSOR_SHAPES, forward
from openbell.operators import prices as px
from openbell.plans import forecasting, prices


def scalar_forward(x, w):
    """Textbook LSTM, one unit and one step at a time, in Python floats."""
    units = w["lstm_recurrent_kernel"].shape[0]
    h = [0.0] * units
    c = [0.0] * units
    sig = lambda v: 1.0 / (1.0 + math.exp(-v))
    for xt in x:
        z = [xt * w["lstm_kernel"][0][j] + sum(h[k] * w["lstm_recurrent_kernel"][k][j]
                                               for k in range(units)) + w["lstm_bias"][j]
             for j in range(4 * units)]
        for u in range(units):
            i, f = sig(z[u]), sig(z[units + u])
            g, o = math.tanh(z[2 * units + u]), sig(z[3 * units + u])
            c[u] = f * c[u] + i * g
            h[u] = o * math.tanh(c[u])
    hidden = [sig(sum(h[k] * w["dense1_kernel"][k][j] for k in range(units)) + w["dense1_bias"][j])
              for j in range(w["dense1_kernel"].shape[1])]
    return sum(hidden[j] * w["dense2_kernel"][j][0] for j in range(len(hidden))) + w["dense2_bias"][0]


def random_weights(seed=3, scale=0.3):
    rng = np.random.default_rng(seed)
    return {k: rng.normal(size=s) * scale for k, s in TENSOR_SHAPES.items()}


def test_zero_weights():
    w = {k: np.zeros(s) for k, s in TENSOR_SHAPES.items()}
    w["dense2_bias"] = np.array([0.25])
    assert forward(np.random.rand(3, 40), w) == pytest.approx([0.25] * 3)
    w["dense2_bias"] = np.array([0.0])
    w["dense2_kernel"] = np.full((64, 1), 1 / 64)
    assert forward(np.random.rand(2, 40), w) == pytest.approx([0.5] * 2)


def test_gate_and_step_order():
    """One unit, gates ordered input, forget, cell, output."""
    from openbell.functions import network

    w = {"lstm_kernel": np.array([[0.5, -0.5, 1.0, 0.25]]),
         "lstm_recurrent_kernel": np.array([[0.1, 0.2, 0.3, 0.4]]),
         "lstm_bias": np.array([0.0, 1.0, 0.0, 0.0])}
    old = network.UNITS
    network.UNITS = 1
    try:
        for x, expected in [([1, 0.5, 0], 0.248796058), ([0, 0.5, 1], 0.329004033)]:
            probe = dict(w, dense1_kernel=np.eye(1), dense1_bias=np.zeros(1),
                         dense2_kernel=np.eye(1), dense2_bias=np.zeros(1))
            # Read the hidden state back through an identity head:
            # y = sigmoid(h), so h = logit(y).
            y = forward(np.array([x], dtype=float), probe, dtype=np.float64)[0]
            assert math.log(y / (1 - y)) == pytest.approx(expected, abs=1e-8)
    finally:
        network.UNITS = old


def test_batched_matches_scalar():
    w = random_weights()
    x = np.random.default_rng(5).random((6, 40))
    got = forward(x, w)
    expected = [scalar_forward(row, w) for row in x]
    assert got == pytest.approx(expected, rel=1e-4)


def test_routed_signals_match_routed_forecasts(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    signals = {(r.date, r.company): r for r in
               forecasting.signal_backfill_by_model(spark, base).collect()}
    forecasts = {(r.date, r.company): r for r in
                 forecasting.forecast_by_model(spark, base).collect()}
    assert set(signals) == set(forecasts)
    for key, f in forecasts.items():
        s = signals[key]
        assert (s.model_name, s.as_of) == (f.model_name, f.as_of)
        assert abs(s.model_predicted - f.model_predicted) <= Decimal("0.01")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def made_up_prices(spark):
    """Series of 39, 40 and 42 prices and one that never changes."""
    first = dt.date(2021, 1, 1)
    rows = [(first + dt.timedelta(days=k), company, Decimal(1000 + step * (k * 37 % 101)).scaleb(-2))
            for company, count, step in (("A", 39, 1), ("B", 40, 7), ("C", 42, 13), ("D", 41, 0)) for k in range(count)]
    return spark.createDataFrame(rows, "date date, company string, open decimal(15,2)")


def test_windows_are_those_of_the_lags(spark):
    stored = made_up_prices(spark)
    frame = px.scaled_frame(stored)
    # No list is gathered anew for every row.
    assert "collect_list" not in plan_of(frame)
    following = {(r.company, r.date): r for r in stored.collect()}
    lags = px.scale_lags(px.lag_features(stored)).collect()
    got = {(r.company, r.as_of): r for r in frame.collect()}
    assert len(lags) == len(got) == 6
    for want in lags:
        row = got[want.company, want.as_of]
        after = following.get((want.company, want.as_of + dt.timedelta(days=1)))
        assert (row.x, row.lo, row.hi) == (want.x, want.lo, want.hi)
        assert row.last_open == following[want.company, want.as_of].open
        assert (row.next_date, row.next_open) == ((after.date, after.open) if after else (None, None))
