"""Hand-written broker messages, made up for the test, and what becomes of them."""

from __future__ import annotations

import datetime as dt

from openbell.operators.broker import broker_events, broker_quarantine


def test_malformed_bodies_are_set_aside(spark):
    bodies = ['{"orderId": 1, "status": "Filled"}', '{"orderId": 2, "status": "Filled"} tail',
              '{"orderId": 1.5, "status": "Filled"}', '{"orderId": 3, "filled": "7"}', '{"orderId": 4', "[1]",
              '{"orderId": 5}, 5', '{"orderId": 6}, {"orderId": 7}', '{"orderId": 8}], [9', '{"orderId": 8}, null', ""]
    rows = [(k, dt.datetime(2024, 1, 2), "orderstatus", 1, body) for k, body in enumerate(bodies)]
    table = spark.createDataFrame(rows + rows[:1], "msg_id long, received_at timestamp, kind string, order_id long, body string")
    assert [(r.msg_id, r.order_id) for r in broker_events(table).collect()] == [(0, 1)]
    assert {r.msg_id: r.reason for r in broker_quarantine(table).collect()} == {
        1: "bad_json", 2: "bad_field", 3: "bad_field", **dict.fromkeys(range(4, 11), "bad_json")}
