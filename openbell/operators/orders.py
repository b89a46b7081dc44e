"""Order sizing.

A buy orders ``lot`` shares whatever is held.  A sell orders the whole
holding when it is positive and sets it to 0; otherwise there is no order.

Holdings feed back into sells, but no recursion is needed.  In a company's
signal order let ``X`` be the opening holding plus the lots bought before a
signal.  Each effective sell lifts the running total sold to ``X`` at that
point, so the total sold before a signal is
``S = max(0, max of X over earlier sells)`` and the holding is ``X - S``.
Both are running window aggregates over the company's series, which is
bounded by its trading days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOT = 100
# Fixed contract defaults of every order record.
ORDER_DEFAULTS = {
    "order_type": "MKT",
    "security_type": "STK",
    "exchange": "SMART",
    "primary_exchange": "SMART",
    "currency": "USD",
}


def size_orders(signals: DataFrame, lot: int = LOT, opening: DataFrame | None = None,
                order_col: str = "date") -> DataFrame:
    """Sized orders from the signals of a company in ``order_col`` order.

    ``opening`` optionally holds ``company, num_shares`` opening holdings
    (0 when absent).  Returns the signal columns plus ``quantity``,
    ``holding_before`` and ``holding_after`` for every signal, orders or not.
    """
    rows = signals
    if opening is not None:
        rows = rows.join(opening.select("company", F.col("num_shares").alias("_open0")),
                         "company", "left")
    else:
        rows = rows.withColumn("_open0", F.lit(0).cast("bigint"))
    w = Window.partitionBy("company").orderBy(order_col)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    is_buy = F.col("action") == "buy"
    bought_before = F.coalesce(F.sum(F.when(is_buy, lot).otherwise(0)).over(before), F.lit(0))
    x = F.coalesce(F.col("_open0"), F.lit(0)) + bought_before
    rows = rows.withColumn("_x", x.cast("bigint"))
    sold_before = F.greatest(
        F.lit(0), F.coalesce(F.max(F.when(~is_buy, F.col("_x"))).over(before), F.lit(0)))
    rows = rows.withColumn("holding_before", (F.col("_x") - sold_before).cast("bigint"))
    qty = F.when(is_buy, F.lit(lot)).otherwise(F.greatest(F.col("holding_before"), F.lit(0)))
    after = F.when(is_buy, F.col("holding_before") + lot).when(
        F.col("holding_before") > 0, F.lit(0)).otherwise(F.col("holding_before"))
    return (rows.withColumn("quantity", qty.cast("bigint"))
            .withColumn("holding_after", after.cast("bigint"))
            .drop("_open0", "_x"))


def order_backfill(signals: DataFrame, lot: int = LOT) -> DataFrame:
    """Orders (quantity > 0) over the whole signal history, holdings carried
    from order to order (``as_of, date, company, action, quantity,
    holding_after``)."""
    sized = size_orders(signals.select("as_of", "date", "company", "action"), lot)
    return (sized.where(F.col("quantity") > 0)
            .select("as_of", "date", "company", "action", "quantity", "holding_after"))


def order_outbox(orders: DataFrame) -> DataFrame:
    """Broker order records: the key ``as_of:company:action`` and the fixed
    contract defaults.  Nothing is sent."""
    key = F.concat_ws(":", F.date_format("as_of", "yyyy-MM-dd"), F.col("company"),
                      F.col("action"))
    return orders.select(
        key.alias("order_key"), "as_of", F.col("company").alias("symbol"), "action",
        F.col("quantity").cast("bigint").alias("quantity"),
        *[F.lit(v).alias(k) for k, v in ORDER_DEFAULTS.items()])


def traded_actions(signals: DataFrame, run_days: DataFrame) -> DataFrame:
    """The actions each run day trades: the signals on the newest forecast
    date among those made on or before the run day (newest over the whole
    set, not per company).  Returns ``run_day, company, action``.

    The run-day to newest-date map is built over distinct (as_of, date)
    pairs, at most one per calendar day, so its single ordered window stays
    small whatever the number of companies.
    """
    pairs = signals.select("as_of", "date").distinct()
    stacked = (run_days.select(F.col("run_day").alias("_t"), F.lit(1).alias("_k"),
                               F.lit(None).cast("date").alias("_d"))
               .unionByName(pairs.select(F.col("as_of").alias("_t"), F.lit(0).alias("_k"),
                                         F.col("date").alias("_d"))))
    upto = Window.orderBy("_t", "_k").rowsBetween(Window.unboundedPreceding, 0)
    newest = (stacked.select("_t", "_k", F.max("_d").over(upto).alias("_newest"))
              .where((F.col("_k") == 1) & F.col("_newest").isNotNull())
              .select(F.col("_t").alias("run_day"), "_newest"))
    return (signals.join(F.broadcast(newest), signals["date"] == newest["_newest"])
            .select("run_day", "company", "action"))


def replay_orders(actions: DataFrame, buys: DataFrame, sells: DataFrame,
                  lot: int = LOT) -> DataFrame:
    """Size the traded actions of a sequence of run days against the ledgers.

    ``actions`` holds ``run_day, company, action``.  A company's holding
    before a run is its ledger shares dated before the run day plus the
    orders booked by earlier runs.  An order is booked unless its side's
    ledger already has a row on (run day, company), in which case that row
    stays and already counts.  Returns one row per order: ``as_of, company,
    action, quantity, holding_before``.
    """
    existing = (buys.select(F.lit("buy").alias("_side"), "date", "company")
                .unionByName(sells.select(F.lit("sell").alias("_side"), "date", "company"))
                .distinct().withColumn("_exists", F.lit(True)))
    runs = (actions.join(existing,
                         (actions["action"] == existing["_side"])
                         & (actions["run_day"] == existing["date"])
                         & (actions["company"] == existing["company"]), "left")
            .select(actions["company"], F.col("run_day").alias("_t"), F.lit(0).alias("_k"),
                    actions["action"], F.col("_exists").isNull().alias("_booked"),
                    F.lit(0).cast("bigint").alias("_flow")))
    flows = (buys.select("company", F.col("date").alias("_t"),
                         F.col("num_shares").cast("bigint").alias("_flow"))
             .unionByName(sells.select("company", F.col("date").alias("_t"),
                                       (-F.col("num_shares")).cast("bigint").alias("_flow")))
             .select("company", "_t", F.lit(1).alias("_k"),
                     F.lit(None).cast("string").alias("action"),
                     F.lit(None).cast("boolean").alias("_booked"), "_flow"))
    before = (Window.partitionBy("company").orderBy("_t", "_k")
              .rowsBetween(Window.unboundedPreceding, -1))
    booked_buy = (F.col("action") == "buy") & F.col("_booked")
    booked_sell = (F.col("action") == "sell") & F.col("_booked")
    x = (F.coalesce(F.sum("_flow").over(before), F.lit(0))
         + lot * F.coalesce(F.count(F.when(booked_buy, 1)).over(before), F.lit(0)))
    stacked = runs.unionByName(flows).withColumn("_x", x.cast("bigint"))
    sold = F.greatest(F.lit(0), F.coalesce(F.max(F.when(booked_sell, F.col("_x"))).over(before),
                                           F.lit(0)))
    held = stacked.withColumn("holding_before", (F.col("_x") - sold).cast("bigint"))
    qty = F.when(F.col("action") == "buy", F.lit(lot)).otherwise(
        F.greatest(F.col("holding_before"), F.lit(0)))
    return (held.where(F.col("_k") == 0)
            .withColumn("quantity", qty.cast("bigint"))
            .where(F.col("quantity") > 0)
            .select(F.col("_t").alias("as_of"), "company", "action", "quantity",
                    "holding_before"))
