"""Settlement, bias-boosted forecasts and buy / sell signals.

``boosted = model_predicted - bias`` with the company's running bias: the
mean of the non-null residuals of its earlier-dated forecasts, 0 when there
is none.  A signal is ``buy`` when the boosted value is strictly above the
open of the run day (``as_of``), else ``sell``; the comparison uses the
unrounded boosted value and is done in exact integer cents,
``(forecast - open) * count > residual_sum``.  The stored boosted prediction
is that exact rational rounded half up to cents.

Forecast frames carry each run day's open and the company's next stored
price, so settlement (``lead`` over the series) and the running bias are
window expressions over the same company partitioning as the features: the
whole signal job needs one shuffle by company after ingest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from openbell.functions.money import MONEY, WIDE, cents_of, from_cents, round_ratio_half_up
from openbell.operators.residuals import SUM_TYPE


def settle_in_series(frame: DataFrame) -> DataFrame:
    """Residual of each forecast from the next stored price of its company:
    the next stored row is the forecast day's price exactly when its date
    equals the forecast date, since prices are only stored on trading days
    and the forecast date is the next trading day."""
    residual = F.when(F.col("next_date") == F.col("date"),
                      (F.col("next_open") - F.col("model_predicted")).cast(MONEY))
    return frame.withColumn("residual", residual)


def with_running_bias(settled: DataFrame, order_col: str = "as_of") -> DataFrame:
    """Add ``residual_sum`` and ``residual_count`` over the company's earlier
    forecasts (rows before this one in forecast order)."""
    earlier = (Window.partitionBy("company").orderBy(order_col)
               .rowsBetween(Window.unboundedPreceding, -1))
    return (settled
            .withColumn("residual_sum",
                        F.coalesce(F.sum("residual").over(earlier), F.lit(0)).cast(SUM_TYPE))
            .withColumn("residual_count", F.count("residual").over(earlier).cast("bigint")))


def decide(rows: DataFrame) -> DataFrame:
    """Add ``boosted_prediction`` and ``action`` from ``model_predicted``,
    ``residual_sum``, ``residual_count`` and ``last_open``."""
    n = F.greatest(F.coalesce(F.col("residual_count"), F.lit(0)), F.lit(1)).cast(WIDE)
    s = F.when(F.col("residual_count") > 0, cents_of(F.col("residual_sum"))).otherwise(
        F.lit(0).cast(WIDE))
    boosted_num = cents_of(F.col("model_predicted")) * n - s   # boosted, in cents, times n
    beats_open = boosted_num > cents_of(F.col("last_open")) * n
    action = F.when(F.col("last_open").isNotNull() & beats_open, "buy").otherwise("sell")
    return (rows
            .withColumn("boosted_prediction", from_cents(round_ratio_half_up(boosted_num, n)))
            .withColumn("action", action))


def signals_from_frame(frame: DataFrame) -> DataFrame:
    """Full signal rows from a dated forecast frame (``as_of, date, company,
    model_predicted, last_open, next_date, next_open``)."""
    return decide(with_running_bias(settle_in_series(frame)))


def daily_signal_counts(signals: DataFrame) -> DataFrame:
    """Per forecast day: buy and sell signals and companies."""
    return signals.groupBy("date").agg(
        F.count(F.when(F.col("action") == "buy", 1)).alias("buys"),
        F.count(F.when(F.col("action") == "sell", 1)).alias("sells"),
        F.count("*").alias("companies"))
