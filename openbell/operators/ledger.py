"""Trade ledgers, holdings and cash.

Ledgers are aggregated per company before they are joined, so a join never
multiplies raw ledger rows.  Per-date series (holding history, running
cash) are aggregated to one row per date first; a running total over dates
is bounded by the calendar, not by the number of trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from openbell.operators.prices import asof_backward

CASH = "decimal(38,2)"
LEDGER_KEY = ["date", "company"]


def sided(buys: DataFrame, sells: DataFrame) -> DataFrame:
    """Both ledgers stacked with a ``side`` column ('buy' / 'sell')."""
    cols = ["date", "company", "num_shares"]
    return (buys.select(F.lit("buy").alias("side"), *cols)
            .unionByName(sells.select(F.lit("sell").alias("side"), *cols)))


def signed(buys: DataFrame, sells: DataFrame) -> DataFrame:
    """Both ledgers as signed share flows (buys positive, sells negative)."""
    return (buys.select("date", "company", F.col("num_shares").alias("flow"))
            .unionByName(sells.select("date", "company", (-F.col("num_shares")).alias("flow"))))


def shares_by_company(buys: DataFrame, sells: DataFrame) -> DataFrame:
    """Per (side, company): total shares and ledger rows."""
    return sided(buys, sells).groupBy("side", "company").agg(
        F.sum("num_shares").cast("bigint").alias("total"),
        F.count("*").alias("trades"))


def _totals(ledger: DataFrame, name: str) -> DataFrame:
    return ledger.groupBy("company").agg(F.sum("num_shares").cast("bigint").alias(name))


def current_shares(buys: DataFrame, sells: DataFrame) -> DataFrame:
    """Bought minus sold for companies present in both ledgers (inner match)."""
    return (_totals(buys, "_bought").join(_totals(sells, "_sold"), "company", "inner")
            .select("company", (F.col("_bought") - F.col("_sold")).alias("num_shares")))


def positions(buys: DataFrame, sells: DataFrame, before=None) -> DataFrame:
    """Bought minus sold for every company in either ledger, a missing side
    counting 0.  With ``before`` (a date), only rows dated before it count.
    One aggregation over the signed union, no join."""
    flows = signed(buys, sells)
    if before is not None:
        flows = flows.where(F.col("date") < F.to_date(F.lit(str(before))))
    return flows.groupBy("company").agg(F.sum("flow").cast("bigint").alias("num_shares"))


def shares_owned(buys: DataFrame, sells: DataFrame) -> DataFrame:
    """Holding after every (date, company) with ledger activity."""
    daily = signed(buys, sells).groupBy("date", "company").agg(F.sum("flow").alias("_flow"))
    running = (Window.partitionBy("company").orderBy("date")
               .rowsBetween(Window.unboundedPreceding, 0))
    return daily.select("date", "company",
                        F.sum("_flow").over(running).cast("bigint").alias("num_shares"))


def trade_asof_price(buys: DataFrame, sells: DataFrame, prices: DataFrame) -> DataFrame:
    """Every ledger row with its company's newest stored price dated on or
    before the ledger date (``price_date``, ``open``; null when none)."""
    trades = sided(buys, sells)
    return asof_backward(trades, prices.select("date", "company", "open"), by="company",
                         time_col="date", value_cols=["open"], quote_time="price_date")


def _priced_rows(buys: DataFrame, sells: DataFrame, prices: DataFrame) -> DataFrame:
    """Ledger rows with the open on the ledger date itself (null if none)."""
    quotes = prices.select("date", "company", F.col("open").alias("_open"))
    rows = sided(buys, sells).join(quotes, LEDGER_KEY, "left")
    value = (F.col("num_shares").cast("decimal(20,0)") * F.col("_open")).cast(CASH)
    return rows.select("side", "date", "company", "num_shares",
                       F.col("_open").alias("open"), value.alias("value"))


def cash_balance(buys: DataFrame, sells: DataFrame, prices: DataFrame,
                 start=1000) -> DataFrame:
    """Cash left from ``start`` after all trades priced at that day's open."""
    rows = _priced_rows(buys, sells, prices)
    signed_value = F.when(F.col("side") == "buy", -F.col("value")).otherwise(F.col("value"))
    agg = rows.agg(
        F.sum(F.when(F.col("open").isNotNull(), signed_value)).alias("_net"),
        F.count(F.col("open")).alias("priced_rows"),
        F.count(F.when(F.col("open").isNull(), 1)).alias("unpriced_rows"))
    cash = (F.lit(start).cast(CASH) + F.coalesce(F.col("_net"), F.lit(0).cast(CASH))).cast(CASH)
    return agg.select(cash.alias("cash"), "priced_rows", "unpriced_rows")


def cash_history(buys: DataFrame, sells: DataFrame, prices: DataFrame,
                 start=1000) -> DataFrame:
    """Running cash after each date with priced trades, and that date's
    buy and sell values.  Aggregated to one row per date before the running
    total, which is a single ordered window over at most one row per
    calendar day."""
    rows = _priced_rows(buys, sells, prices).where(F.col("open").isNotNull())
    zero = F.lit(0).cast(CASH)
    daily = rows.groupBy("date").agg(
        F.coalesce(F.sum(F.when(F.col("side") == "buy", F.col("value"))), zero)
        .cast(CASH).alias("day_buys"),
        F.coalesce(F.sum(F.when(F.col("side") == "sell", F.col("value"))), zero)
        .cast(CASH).alias("day_sells"))
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    net = F.sum(F.col("day_sells") - F.col("day_buys")).over(running)
    return daily.select("date", (F.lit(start).cast(CASH) + net).cast(CASH).alias("cash"),
                        "day_buys", "day_sells")


def ledger_rows(orders: DataFrame, date_col: str = "as_of") -> DataFrame:
    """Orders as ledger rows (``side, date, company, num_shares``)."""
    return orders.select(F.col("action").alias("side"), F.col(date_col).alias("date"),
                         "company", F.col("quantity").cast("bigint").alias("num_shares"))


def ledger_append(orders: DataFrame, buys: DataFrame, sells: DataFrame) -> DataFrame:
    """The ledger rows the orders add: a (date, company) already present in
    that side's ledger is skipped and the existing row stays."""
    new = ledger_rows(orders)
    existing = sided(buys, sells).select("side", "date", "company")
    return new.join(existing, ["side", "date", "company"], "left_anti")
