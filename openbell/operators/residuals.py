"""Forecast settlement and bias.

A forecast's residual is the actual open on its forecast day minus the
forecast, null until that price exists.  The bias of a forecast is the mean
residual of the same company's earlier-dated forecasts: exactly the
residuals known when it was made, since forecasts look one trading day
ahead.  Companies never mix; the pooled variants exist to reproduce the
single-company reading of the original unfiltered aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from openbell.functions.money import MONEY

SUM_TYPE = "decimal(25,2)"


def settle(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Forecasts with ``residual = open - model_predicted`` on the forecast
    day (null when that day has no price): ``date, company,
    model_predicted, residual, as_of``.  Prices without a forecast add
    nothing."""
    actual = prices.select("date", "company", F.col("open").alias("_actual"))
    joined = forecasts.join(actual, ["date", "company"], "left")
    return joined.select(
        "date", "company", "model_predicted",
        (F.col("_actual") - F.col("model_predicted")).cast(MONEY).alias("residual"),
        "as_of")


def _bias_over(settled: DataFrame, frame) -> DataFrame:
    count = F.count("residual").over(frame)
    total = F.coalesce(F.sum("residual").over(frame), F.lit(0)).cast(SUM_TYPE)
    out = settled.select(
        "date", "company",
        total.alias("residual_sum"),
        count.cast("bigint").alias("residual_count"))
    return out.withColumn(
        "bias",
        F.when(F.col("residual_count") > 0,
               F.col("residual_sum").cast("double") / F.col("residual_count").cast("double")))


def running_bias(settled: DataFrame) -> DataFrame:
    """Per forecast, sum, count and mean of the company's earlier residuals."""
    earlier = (Window.partitionBy("company").orderBy("date")
               .rowsBetween(Window.unboundedPreceding, -1))
    return _bias_over(settled, earlier)


def trailing_bias(settled: DataFrame, lookback: int = 181) -> DataFrame:
    """As ``running_bias`` over only the ``lookback - 1`` preceding forecasts.

    The trailing sum is a difference of running sums,
    ``S(k-1) - S(k-lookback)``, so its cost does not grow with the lookback
    (a sliding frame would re-add ``lookback`` rows for every forecast)."""
    order = Window.partitionBy("company").orderBy("date")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    running = settled.select(
        "date", "company",
        F.coalesce(F.sum("residual").over(upto), F.lit(0)).alias("_s"),
        F.count("residual").over(upto).alias("_c"),
        F.coalesce(F.col("residual"), F.lit(0)).alias("_r"),
        F.col("residual").isNotNull().cast("bigint").alias("_n"))
    back = max(lookback, 1)
    total = ((F.col("_s") - F.col("_r"))
             - F.coalesce(F.lag("_s", back).over(order), F.lit(0))).cast(SUM_TYPE)
    count = ((F.col("_c") - F.col("_n"))
             - F.coalesce(F.lag("_c", back).over(order), F.lit(0))).cast("bigint")
    if lookback < 2:
        total, count = F.lit(0).cast(SUM_TYPE), F.lit(0).cast("bigint")
    out = running.select("date", "company", total.alias("residual_sum"),
                         count.alias("residual_count"))
    return out.withColumn(
        "bias",
        F.when(F.col("residual_count") > 0,
               F.col("residual_sum").cast("double") / F.col("residual_count").cast("double")))


def _mean_double(col: str):
    """Mean of a decimal column as the correctly rounded double of the exact
    mean (exact sum, one division)."""
    return F.sum(col).cast("double") / F.count(col).cast("double")


def mean_residual(settled: DataFrame) -> DataFrame:
    """Per company: settled forecasts and their mean residual."""
    return settled.groupBy("company").agg(
        F.count("residual").alias("n_residuals"),
        _mean_double("residual").alias("mean_residual"))


def pooled_mean_residual(settled: DataFrame) -> DataFrame:
    """One row over all companies together."""
    return settled.agg(
        F.count("residual").alias("n_residuals"),
        _mean_double("residual").alias("mean_residual"))


def forecast_error_report(signals: DataFrame) -> DataFrame:
    """Per company: forecasts, settled ones, mean, mean absolute and largest
    absolute residual."""
    abs_res = F.abs("residual")
    return signals.groupBy("company").agg(
        F.count("*").alias("n_forecasts"),
        F.count("residual").alias("n_settled"),
        _mean_double("residual").alias("mean_residual"),
        (F.sum(abs_res).cast("double") / F.count("residual").cast("double"))
        .alias("mean_abs_residual"),
        F.max(abs_res).cast(MONEY).alias("max_abs_residual"))


def residual_quantiles(settled: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each company's absolute
    residual.  ``percentile_approx`` keeps a bounded sketch per company, so
    a company with a huge history never gathers its residuals in one
    place."""
    abs_res = F.abs("residual").cast(MONEY)
    q = F.percentile_approx(abs_res, [0.5, 0.9], accuracy)
    return (settled.where(F.col("residual").isNotNull())
            .groupBy("company")
            .agg(F.count("*").alias("n_settled"), q.alias("_q"))
            .select("company", "n_settled",
                    F.col("_q")[0].cast(MONEY).alias("p50"),
                    F.col("_q")[1].cast(MONEY).alias("p90")))


def update_residuals(stored: DataFrame, new_prices: DataFrame) -> DataFrame:
    """The stored predictions with the residual of every new price's day and
    company set to open minus forecast, in place of any value there.  Rows
    without a new price stay as they are, and a price without a prediction adds
    no row."""
    actual = new_prices.select("date", "company", F.col("open").alias("_actual"))
    fresh = (F.col("_actual") - F.col("model_predicted")).cast(MONEY)
    return (stored.join(actual, ["date", "company"], "left")
            .select(*[F.coalesce(fresh, "residual").alias("residual") if c == "residual" else F.col(c)
                      for c in stored.columns]))
