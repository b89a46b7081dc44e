"""Typed events from the raw broker callback log.

Each message body is parsed once into Spark's ``VARIANT`` type, which keeps
the JSON type of every field, so a quoted number or a truncated body is
detected exactly, inside the JVM, without a Python round trip.

A message of a known kind (``openOrder``, ``orderStatus``, ``execDetails``,
case ignored) becomes an event when its body is a JSON object whose used
fields are absent or of the right JSON type; otherwise it is quarantined
with ``bad_json`` (not a JSON object) or ``bad_field`` (a used field of the
wrong type).  Replays copy whole rows, so one row per ``msg_id`` is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openbell.operators.ingest import landing_order

# Canonical spelling of the event kinds, keyed by lower case.
KINDS = {"openorder": "openOrder", "orderstatus": "orderStatus", "execdetails": "execDetails"}

_CONTRACT = [
    ("symbol", "$.contract.symbol", "text", "string"),
    ("security_type", "$.contract.secType", "text", "string"),
    ("exchange", "$.contract.exchange", "text", "string"),
    ("currency", "$.contract.currency", "text", "string"),
]

# Used fields per kind: output column, JSON path, JSON type, Spark type.
FIELDS = {
    "orderStatus": [
        ("order_id", "$.orderId", "number", "bigint"),
        ("status", "$.status", "text", "string"),
        ("filled", "$.filled", "number", "double"),
        ("remaining", "$.remaining", "number", "double"),
        ("last_fill_price", "$.lastFillPrice", "number", "double"),
    ],
    "openOrder": [
        ("order_id", "$.orderId", "number", "bigint"),
        *_CONTRACT,
        ("action", "$.order.action", "text", "string"),
        ("order_type", "$.order.orderType", "text", "string"),
        ("quantity", "$.order.totalQuantity", "number", "double"),
        ("status", "$.orderState.status", "text", "string"),
    ],
    "execDetails": [
        ("order_id", "$.execution.orderId", "number", "bigint"),
        *_CONTRACT,
        ("request_id", "$.reqId", "number", "bigint"),
        ("exec_id", "$.execution.execId", "text", "string"),
        ("shares", "$.execution.shares", "number", "double"),
        ("price", "$.execution.price", "number", "double"),
        ("last_liquidity", "$.execution.lastLiquidity", "number", "int"),
    ],
}

EVENT_COLUMNS = [
    ("order_id", "bigint"), ("status", "string"), ("filled", "double"),
    ("remaining", "double"), ("last_fill_price", "double"), ("symbol", "string"),
    ("security_type", "string"), ("exchange", "string"), ("currency", "string"),
    ("action", "string"), ("order_type", "string"), ("quantity", "double"),
    ("request_id", "bigint"), ("exec_id", "string"), ("shares", "double"),
    ("price", "double"), ("last_liquidity", "int"),
]

_NUMERIC = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _json_type_ok(v: Column, path: str, kind: str, stored: str) -> Column:
    t = F.schema_of_variant(F.variant_get(v, path, "variant"))
    if kind == "text":
        good = t == "STRING"
    else:
        good = t.isin(*_NUMERIC) | t.startswith("DECIMAL")
        if stored in ("int", "bigint"):  # a fraction has no place in an id
            good = good & F.coalesce(F.try_variant_get(v, path, "double") % 1 == 0, F.lit(False))
    return t.isNull() | (t == "VOID") | good


def _classified(messages: DataFrame) -> DataFrame:
    """Known-kind messages, one per msg_id, with the parsed body, the
    canonical kind and a reason (null when readable)."""
    kind_map = F.create_map(*[x for k, v in KINDS.items() for x in (F.lit(k), F.lit(v))])
    # Parse before the replay dedup: the shuffle materialises the parsed
    # body once, so the many field probes below read it instead of each
    # re-parsing the text.
    known = (messages
             .withColumn("_kind", kind_map[F.lower(F.col("kind"))])
             .where(F.col("_kind").isNotNull())
             # The parser ignores text after a value.  A body that is one value is also
             # the only element of an array, and a field's value; other text is not both.
             .withColumn("_a", F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))))
             .withColumn("_v", F.when(
                 F.try_variant_get("_a", "$[1]", "variant").isNull()
                 & F.try_parse_json(F.concat(F.lit('{"body":'), "body", F.lit("}"))).isNotNull(),
                 F.try_variant_get("_a", "$[0]", "variant")))
             .drop("_a").dropDuplicates(["msg_id"]))
    is_object = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    fields_ok = F.lit(True)
    for kind, fields in FIELDS.items():
        ok = F.lit(True)
        for _, path, jtype, stored in fields:
            ok = ok & _json_type_ok(F.col("_v"), path, jtype, stored)
        fields_ok = F.when(F.col("_kind") == kind, ok).otherwise(fields_ok)
    reason = F.when(~is_object, "bad_json").when(~fields_ok, "bad_field")
    return known.withColumn("_reason", reason)


def classify_messages(messages: DataFrame) -> DataFrame:
    """Known-kind messages, one per msg_id, parsed once, with the reason
    (null when readable); feeds ``events_of`` and ``quarantine_of``."""
    return _classified(messages)


def broker_events(messages: DataFrame) -> DataFrame:
    """Typed order, status and execution events, one per readable message."""
    return events_of(_classified(messages))


def events_of(classified: DataFrame) -> DataFrame:
    good = classified.where(F.col("_reason").isNull())
    v = F.col("_v")
    cols = []
    for name, spark_type in EVENT_COLUMNS:
        expr = F.lit(None).cast(spark_type)
        for kind, fields in FIELDS.items():
            for col_name, path, _, typ in fields:
                if col_name == name:
                    expr = F.when(F.col("_kind") == kind,
                                  F.try_variant_get(v, path, typ)).otherwise(expr)
        cols.append(expr.cast(spark_type).alias(name))
    return good.select("msg_id", "received_at", F.col("_kind").alias("kind"), *cols)


def broker_quarantine(messages: DataFrame) -> DataFrame:
    """Known-kind messages whose body cannot be read, with the reason."""
    return quarantine_of(_classified(messages))


def quarantine_of(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("_reason").isNotNull())
            .select("msg_id", "kind", F.col("_reason").alias("reason"), "body"))


def arrival_order():
    """Arrival order (received_at, then msg_id) as one fixed-width value, so
    latest- and earliest-by aggregates stay hash aggregates."""
    return landing_order(F.col("received_at"), F.col("msg_id"))


def order_status_latest(events: DataFrame) -> DataFrame:
    """Per order, the latest status report by arrival (received_at, then
    msg_id), and how many reports there were."""
    status = (events.where((F.col("kind") == "orderStatus") & F.col("order_id").isNotNull())
              .withColumn("_arrival", arrival_order()))
    latest = [F.max_by(c, "_arrival").alias(c)
              for c in ("status", "filled", "remaining", "last_fill_price")]
    return status.groupBy("order_id").agg(
        *latest, F.max_by("received_at", "_arrival").alias("status_at"),
        F.count("*").alias("n_status"))


def executions(events: DataFrame) -> DataFrame:
    """Complete executions, one per exec_id (the earliest received, then
    least msg_id)."""
    fills = (events.where((F.col("kind") == "execDetails") & F.col("order_id").isNotNull()
                          & F.col("exec_id").isNotNull() & F.col("shares").isNotNull()
                          & F.col("price").isNotNull())
             .withColumn("_arrival", arrival_order()))
    return fills.groupBy("exec_id").agg(
        *[F.min_by(c, "_arrival").alias(c)
          for c in ("received_at", "msg_id", "order_id", "symbol", "shares", "price")],
        F.min("_arrival").alias("_arrival"))


def execution_summary(events: DataFrame) -> DataFrame:
    """Per order: fills, shares, volume-weighted price and fill times."""
    fills = executions(events)
    total = F.sum("shares")
    return fills.groupBy("order_id").agg(
        F.min_by("symbol", "_arrival").alias("symbol"),
        F.count("*").alias("n_fills"),
        total.alias("shares"),
        F.when(total != 0, F.sum(F.col("shares") * F.col("price")) / total).alias("vwap"),
        F.min("received_at").alias("first_fill_at"),
        F.max("received_at").alias("last_fill_at"),
    )


def filled_positions(events: DataFrame) -> DataFrame:
    """Net filled shares per symbol, each execution signed by the side of
    its order's earliest openOrder event; unmatched executions counted."""
    sides = (events.where((F.col("kind") == "openOrder") & F.col("order_id").isNotNull())
             .withColumn("_arrival", arrival_order())
             .groupBy("order_id")
             .agg(F.upper(F.min_by("action", "_arrival")).alias("_side")))
    fills = executions(events).join(sides, "order_id", "left")
    buy = F.col("_side") == "BUY"
    sell = F.col("_side") == "SELL"
    zero = F.lit(0.0)
    agg = fills.groupBy("symbol").agg(
        F.coalesce(F.sum(F.when(buy, F.col("shares"))), zero).alias("bought"),
        F.coalesce(F.sum(F.when(sell, F.col("shares"))), zero).alias("sold"),
        F.count(F.when(~F.coalesce(buy | sell, F.lit(False)), 1)).alias("unmatched_fills"))
    return agg.select("symbol", "bought", "sold",
                      (F.col("bought") - F.col("sold")).alias("net_shares"), "unmatched_fills")


def position_reconciliation(filled: DataFrame, booked: DataFrame) -> DataFrame:
    """Booked ledger holdings against broker-filled net shares, per ticker.

    ``filled`` is ``filled_positions`` (symbol, net_shares, ...); ``booked``
    holds ``company, num_shares``.  One row per ticker in either; a missing
    side counts 0; ``difference = booked - filled``.
    """
    fills = filled.select(F.col("symbol").alias("company"),
                          F.col("net_shares").alias("filled_shares"))
    joined = booked.select("company", F.col("num_shares").alias("booked_shares")).join(
        fills.where(F.col("company").isNotNull()), "company", "full")
    booked_col = F.coalesce(F.col("booked_shares"), F.lit(0)).cast("bigint")
    filled_col = F.coalesce(F.col("filled_shares"), F.lit(0.0))
    return joined.select("company", booked_col.alias("booked_shares"),
                         filled_col.alias("filled_shares"),
                         (booked_col - filled_col).alias("difference"))
