"""What trades have earned: the account's value, profits per sale, and what the
stored forecasts would have made.

A trade is a ledger row with a fill: the order was executed, at the fill's price.
Everything is computed on the series of one company, which holds a few rows per
trading day, and then summed over companies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from openbell.functions.money import WIDE, cents_of
from openbell.operators.ledger import CASH, sided
from openbell.operators.orders import LOT, size_orders

TRADE_KEY = ["side", "date", "company"]


def filled_trades(buys: DataFrame, sells: DataFrame, fills: DataFrame) -> DataFrame:
    """All ledger rows (``side, date, company, num_shares``) with the ``price``
    per share of their fill, null where the order was never filled."""
    return sided(buys, sells).join(fills.select(*TRADE_KEY, "price"), TRADE_KEY, "left")


def account_history(trades: DataFrame, prices: DataFrame, start=1000) -> DataFrame:
    """Cash, value of the shares held and their total after every day with a price,
    from the first trade on, and the orders never filled so far.

    Every trade and every new price changes what a company's shares are worth.
    These changes, summed by date, make up the value of all shares on any day, so
    no company needs a row on days without one.
    """
    filled, bought = F.col("price").isNotNull(), F.col("side") == "buy"
    shares = F.when(bought, F.col("num_shares")).otherwise(-F.col("num_shares"))
    zero = F.lit(0).cast(CASH)
    events = prices.select("date", "company", F.col("open"), F.lit(0).cast("bigint").alias("shares"), zero.alias("paid"),
                           F.lit(0).alias("unfilled"), F.lit("price").alias("kind"))
    events = events.unionByName(trades.select(
        "date", "company", F.lit(None).cast("decimal(15,2)").alias("open"),
        F.when(filled, shares).otherwise(0).cast("bigint").alias("shares"),
        F.coalesce(shares.cast("decimal(20,0)") * F.col("price"), zero).cast(CASH).alias("paid"),
        F.when(filled, 0).otherwise(1).alias("unfilled"), F.when(filled, "trade").otherwise("order").alias("kind")))
    series = Window.partitionBy("company").orderBy("date", "kind", "shares")
    upto = series.rowsBetween(Window.unboundedPreceding, 0)
    value = (F.sum("shares").over(upto).cast("decimal(20,0)")
             * F.coalesce(F.last("open", ignorenulls=True).over(upto), F.lit(0).cast("decimal(15,2)"))).cast(CASH)
    events = events.withColumn("value", value)
    change = F.col("value") - F.coalesce(F.lag("value").over(series), zero)
    daily = events.withColumn("change", change).groupBy("date").agg(
        F.sum("change").alias("change"), F.sum("paid").alias("paid"), F.sum("unfilled").alias("unfilled"),
        F.max(F.col("kind") == "price").alias("priced"), F.max(F.col("kind") == "trade").alias("traded"))
    # One row per calendar day from here on.
    days = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    cash = (F.lit(start).cast(CASH) - F.sum("paid").over(days)).cast(CASH)
    held = F.sum("change").over(days).cast(CASH)
    return (daily.select("date", cash.alias("cash"), held.alias("holdings_value"), (cash + held).cast(CASH).alias("total"),
                         F.sum("unfilled").over(days).cast("bigint").alias("unfilled_trades"), "priced",
                         F.max("traded").over(days).alias("begun"))
            .where("priced and begun").drop("priced", "begun"))


def realized_profits(trades: DataFrame) -> DataFrame:
    """For every sale, the oldest shares still held that it used up, what they had
    cost and what the sale earned with them.

    Number the shares of a company in the order they were bought.  Sales use them
    up in that order, so a sale takes a stretch of numbers.  It ends at all shares
    sold so far, less those that were sold without being held: the most by which
    sales have ever exceeded the shares bought before them.  The cost of a stretch
    is the difference between the costs of all shares up to its ends.
    """
    buy = F.col("side") == "buy"
    shares = F.col("num_shares").cast("bigint")
    upto = Window.partitionBy("company").orderBy("date", "side").rowsBetween(Window.unboundedPreceding, 0)
    lines = trades.where("price is not null and num_shares > 0").select(
        "company", "date", "side", shares.alias("num_shares"), "price",
        F.sum(F.when(buy, shares).otherwise(0)).over(upto).alias("bought"),
        F.sum(F.when(buy, 0).otherwise(shares)).over(upto).alias("sold"),
        F.sum(F.when(buy, shares.cast("decimal(20,0)") * F.col("price"))).over(upto).cast(CASH).alias("spent"))
    lines = lines.withColumn("to", F.col("sold") + F.least(F.lit(0), F.min(F.col("bought") - F.col("sold")).over(upto)))
    lines = lines.withColumn("from", F.coalesce(F.lag("to").over(Window.partitionBy("company").orderBy("date", "side")),
                                                F.lit(0)))
    # Each end of a stretch meets the purchase that holds the share with its number.
    starts = lines.where(buy).select("company", (F.col("bought") - F.col("num_shares")).alias("at"),
                                     F.struct("date", "price", "bought", "spent").alias("purchase"))
    ends = lines.where(~buy).select(
        "company", "date", "num_shares", "price", (F.col("to") - F.col("from")).alias("matched"), "from",
        F.explode(F.array("from", "to")).alias("at"))
    stacked = ends.unionByName(starts, allowMissingColumns=True)
    by_number = (Window.partitionBy("company").orderBy("at", F.col("purchase").isNull())
                 .rowsBetween(Window.unboundedPreceding, 0))
    met = stacked.withColumn("met", F.last("purchase", ignorenulls=True).over(by_number)).where("purchase is null")
    left = (F.col("met.bought") - F.col("at")).cast("decimal(20,0)") * F.col("met.price")
    cost = F.coalesce(F.col("met.spent") - left, F.lit(0)).cast(CASH)
    sales = met.withColumn("cost", cost).groupBy("date", "company", "num_shares", "price", "matched").agg(
        (F.max("cost") - F.min("cost")).cast(CASH).alias("cost"),
        F.min(F.when(F.col("at") == F.col("from"), F.col("met.date"))).alias("oldest_buy"))
    earned = F.col("matched").cast("decimal(20,0)") * F.col("price") - F.col("cost")
    return sales.select("date", "company", "num_shares", "price", "matched", "cost", earned.cast(CASH).alias("profit"),
                        F.when(F.col("matched") > 0, F.col("oldest_buy")).alias("oldest_buy"))


def strategy_backtest(predictions: DataFrame, prices: DataFrame, bias_signs: tuple[int, ...] = (-1, 1),
                      lot: int = LOT) -> DataFrame:
    """Trade all stored forecasts of each company, once for each bias rule.

    A forecast is compared with, and traded at, the newest price of an earlier
    day.  ``bias_signs``: -1 takes the mean past residual off the forecast, as the
    daily run does; 1 adds it, which corrects a steady lean.  Prices, biases and
    the accounts of all rules come from one sort of a company's series, by which a
    task's memory is that of the rows as they were read.
    """
    stacked = predictions.select("date", "company", "model_predicted", "residual", F.lit(None).cast("decimal(15,2)").alias("open")
                                 ).unionByName(prices.select("date", "company", "open"), allowMissingColumns=True)
    earlier = (Window.partitionBy("company").orderBy("date", F.col("open").isNotNull())
               .rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy("company").orderBy("date", F.col("open").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    signals = stacked.select(
        "date", "company", "model_predicted", "residual",
        F.last("open", ignorenulls=True).over(earlier).alias("last_open"),
        F.last("open", ignorenulls=True).over(whole).alias("newest_open"),
        F.coalesce(cents_of(F.sum("residual").over(earlier)), F.lit(0).cast(WIDE)).alias("_sum"),
        F.greatest(F.count("residual").over(earlier), F.lit(1)).alias("_count")
    ).where("model_predicted is not null and last_open is not null")
    columns, accounts = signals.columns, []
    for k, sign in enumerate(bias_signs):
        above = (cents_of(F.col("model_predicted") - F.col("last_open")) * F.col("_count") + sign * F.col("_sum")) > 0
        sized = size_orders(signals.withColumn("action", F.when(above, "buy").otherwise("sell")), lot)
        order = F.struct(F.lit(sign).alias("bias_sign"), "action", "quantity").alias(f"_order{k}")
        signals = sized.select(*columns, *accounts, order)
        accounts.append(f"_order{k}")
    orders = signals.select(*columns, F.explode(F.array(*accounts)).alias("_order")).select(*columns, "_order.*")
    buy, sell = F.col("action") == "buy", (F.col("action") == "sell") & (F.col("quantity") > 0)
    value = (F.col("quantity").cast("decimal(20,0)") * F.col("last_open")).cast(CASH)
    bias = F.col("_sum").cast("double") / F.col("_count") / 100
    error = F.abs(F.col("residual").cast("double") - F.col("bias_sign") * bias)
    zero = F.lit(0).cast(CASH)
    totals = orders.groupBy("company", "bias_sign").agg(
        F.count(F.when(buy, 1)).alias("n_buys"), F.count(F.when(sell, 1)).alias("n_sells"),
        F.coalesce(F.sum(F.when(buy, value)), zero).cast(CASH).alias("paid"),
        F.coalesce(F.sum(F.when(sell, value)), zero).cast(CASH).alias("received"),
        F.coalesce(F.sum(F.when(buy, F.col("quantity")).when(sell, -F.col("quantity"))), F.lit(0)).alias("holding"),
        F.max("newest_open").alias("_newest"), F.avg(error).alias("mean_abs_error"))
    profit = F.col("received") - F.col("paid") + F.col("holding").cast("decimal(20,0)") * F.col("_newest")
    return totals.select("company", "bias_sign", "n_buys", "n_sells", "paid", "received", "holding",
                         profit.cast(CASH).alias("profit"), "mean_abs_error")
