"""Checks of the stored tables: the rules that a database would enforce, and the
traces of runs that stopped half way."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openbell.functions.calendar import is_weekday
from openbell.operators.calendar import holiday_days, with_next_trading_day
from openbell.operators.prices import WINDOW, numbered_prices

ROW = ["table_name", "date", "company"]


def _problems(rows: DataFrame, **found: Column) -> DataFrame:
    """One row for each problem whose condition holds."""
    names = F.array_compact(F.array(*[F.when(condition, name) for name, condition in found.items()]))
    return rows.select(*ROW, F.explode(names).alias("problem"))


def store_audit(prices: DataFrame, predictions: DataFrame, buys: DataFrame, sells: DataFrame, fills: DataFrame,
                companies: DataFrame, holidays: DataFrame) -> DataFrame:
    """One row per stored row and problem it has (``table_name, date, company,
    problem``):

    * ``unknown_company``: the company is not registered under exactly this name;
    * ``not_trading_day``: a price or forecast for a day without trading;
    * ``no_forecast``: a price with a full window, without a forecast for the next
      trading day;
    * ``residual_missing``, ``residual_wrong``: a forecast whose residual is not the
      stored price of its day minus the forecast;
    * ``unfilled``: a trade without a fill.
    """
    key = ["date", "company"]
    registered = companies.select(F.col("short_name").alias("company"), F.lit(True).alias("_known")).distinct()
    closed = F.broadcast(holiday_days(holidays).select(F.col("day").alias("date"), F.lit(True).alias("_closed")))
    unknown, idle = F.col("_known").isNull(), ~is_weekday(F.col("date")) | F.col("_closed").isNotNull()

    def checked(rows: DataFrame, name: str) -> DataFrame:
        return rows.withColumn("table_name", F.lit(name)).join(registered, "company", "left")

    dated = with_next_trading_day(numbered_prices(prices), "date", holidays, out="_next")
    forecast = predictions.select(F.col("date").alias("_next"), "company", F.lit(True).alias("_forecast"))
    out = [_problems(checked(dated.join(forecast, ["_next", "company"], "left"), "stored_prices").join(closed, "date", "left"),
                     unknown_company=unknown, not_trading_day=idle,
                     no_forecast=(F.col("row_num") >= WINDOW) & F.col("_forecast").isNull())]

    actual = F.col("_open") - F.col("model_predicted")
    settled = predictions.join(prices.select(*key, F.col("open").alias("_open")), key, "left")
    residual = F.col("residual")
    out.append(_problems(checked(settled, "stored_predictions").join(closed, "date", "left"),
                         unknown_company=unknown, not_trading_day=idle,
                         residual_missing=residual.isNull() & F.col("_open").isNotNull(),
                         residual_wrong=residual.isNotNull() & ~residual.eqNullSafe(actual)))

    for side, rows in (("buy", buys), ("sell", sells)):
        filled = fills.where(F.col("side") == side).select(*key, F.lit(True).alias("_filled"))
        out.append(_problems(checked(rows.join(filled, key, "left"), f"{side}_trades"),
                             unknown_company=unknown, unfilled=F.col("_filled").isNull()))
    return reduce(DataFrame.unionByName, out)
