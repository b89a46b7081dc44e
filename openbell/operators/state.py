"""One row per company with all that the next daily run needs.

The state holds the number of stored prices, the newest forty of them, the sum
and count of the residuals and the shares held.  Every part is a sum or a newest
forty, so states merge: adding the state of new rows to a stored state gives the
state of all rows, at the cost of the new ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openbell.operators.prices import WINDOW
from openbell.operators.residuals import SUM_TYPE

RECENT = "array<struct<date:date,open:decimal(15,2)>>"


# A state belongs to a company, and where models are kept apart to one of them.
KEYS = ("model_name", "company")


def _keys(rows: DataFrame) -> list[str]:
    return [key for key in KEYS if key in rows.columns]


def _row(**values: Column) -> list[Column]:
    nothing = {"n_prices": F.lit(0).cast("bigint"), "recent": F.array().cast(RECENT),
               "residual_sum": F.lit(0).cast(SUM_TYPE), "residual_count": F.lit(0).cast("bigint"),
               "holding": F.lit(0).cast("bigint")}
    return [(values.get(name, empty)).alias(name) for name, empty in nothing.items()]


def merge_states(rows: DataFrame, window: int = WINDOW) -> DataFrame:
    """One state for each key out of several.  A company has at most one price per
    trading day, which bounds what meets in a group."""
    newest = F.slice(F.sort_array(F.flatten(F.collect_list("recent")), asc=False), 1, window)
    return rows.groupBy(*_keys(rows)).agg(
        F.sum("n_prices").alias("n_prices"), newest.cast(RECENT).alias("recent"),
        F.sum("residual_sum").cast(SUM_TYPE).alias("residual_sum"),
        F.sum("residual_count").alias("residual_count"), F.sum("holding").cast("bigint").alias("holding"))


def of_prices(prices: DataFrame) -> DataFrame:
    """The state rows of single prices."""
    return prices.select(*_keys(prices), *_row(n_prices=F.lit(1).cast("bigint"), recent=F.array(
        F.struct("date", "open")).cast(RECENT)))


def of_residuals(rows: DataFrame, sign: int = 1) -> DataFrame:
    """The state rows of single residuals, or with ``sign=-1`` of their removal."""
    return rows.where(F.col("residual").isNotNull()).select(*_keys(rows), *_row(
        residual_sum=(F.col("residual") * sign).cast(SUM_TYPE), residual_count=F.lit(sign).cast("bigint")))


def of_flows(flows: DataFrame, sign: int = 1) -> DataFrame:
    """The state rows of single trades, given as signed numbers of shares."""
    return flows.select(*_keys(flows), *_row(holding=(F.col("flow") * sign).cast("bigint")))


def state_report(state: DataFrame, companies: DataFrame) -> DataFrame:
    """The state of every registered company, with zeros where it has no rows."""
    names = companies.select(F.col("short_name").alias("company")).distinct()
    none = dict(zip(("n_prices", "recent", "residual_sum", "residual_count", "holding"), _row()))
    full = names.join(state, "company", "left").select("company", *[
        F.coalesce(name, value).alias(name) for name, value in none.items()])
    return full.select("company", "n_prices", F.get("recent", F.lit(0))["date"].alias("last_date"),
                       F.col("recent.open").alias("recent_opens"), "residual_sum", "residual_count", "holding")
