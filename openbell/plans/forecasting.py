"""Forecast, settlement, bias and signal jobs over the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openbell.functions.money import MONEY
from openbell.operators import forecast as fc
from openbell.operators import hindsight
from openbell.operators import residuals as rs
from openbell.operators import signals as sg
from openbell.operators.ingest import price_winners
from openbell.plans.ingest import stored_prices
from openbell.sources.tables import Tables

SETTLED_COLUMNS = ["date", "company", "model_predicted", "residual", "as_of"]
SIGNAL_COLUMNS = ["date", "company", "as_of", "model_predicted", "residual",
                  "boosted_prediction", "action"]


def model_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which stored models are complete, with tensor and parameter counts."""
    return fc.model_catalog(Tables(spark, base_dir).model_weights())


def lstm_forecast(spark: SparkSession, base_dir: str, model: str = fc.DEFAULT_MODEL) -> DataFrame:
    """Every window scored with the network and dated the next trading day."""
    t = Tables(spark, base_dir)
    return fc.lstm_forecast(stored_prices(t), t.holidays(), t.model_weights(), model)


def _names(t: Tables) -> DataFrame:
    return t.companies().select(F.col("short_name").alias("company"))


def forecast_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every window scored with its company's routed model (default otherwise)."""
    t = Tables(spark, base_dir)
    return fc.forecast_by_model(stored_prices(t), t.holidays(), t.model_weights(),
                                t.model_routes(), companies=_names(t))


def mean_model_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every window forecast with the exact stand-in (the 40-open mean)."""
    t = Tables(spark, base_dir)
    return fc.mean_model_forecast(stored_prices(t), t.holidays())


def _mean_settled(t: Tables) -> DataFrame:
    return sg.settle_in_series(fc.mean_frame(stored_prices(t), t.holidays()))


def forecast_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stand-in forecasts with their residual once the forecast day's price exists."""
    return _mean_settled(Tables(spark, base_dir)).select(*SETTLED_COLUMNS)


def forecast_backfill(spark: SparkSession, base_dir: str,
                      model: str = fc.DEFAULT_MODEL) -> DataFrame:
    """The network's forecast for every window, settled with its residual."""
    t = Tables(spark, base_dir)
    frame = fc.lstm_frame(stored_prices(t), t.holidays(), t.model_weights(), model)
    return sg.settle_in_series(frame).select(*SETTLED_COLUMNS)


def running_bias(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per forecast, the mean residual of the company's earlier forecasts."""
    return rs.running_bias(_mean_settled(Tables(spark, base_dir)))


def trailing_bias(spark: SparkSession, base_dir: str, lookback: int = 181) -> DataFrame:
    """Per forecast, the mean residual of the preceding ``lookback - 1`` forecasts."""
    return rs.trailing_bias(_mean_settled(Tables(spark, base_dir)), lookback)


def mean_residual(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company, the all-history mean residual."""
    return rs.mean_residual(_mean_settled(Tables(spark, base_dir)))


def pooled_mean_residual(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mean residual over all companies together."""
    return rs.pooled_mean_residual(_mean_settled(Tables(spark, base_dir)))


def residual_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate p50 and p90 of each company's absolute residual."""
    return rs.residual_quantiles(_mean_settled(Tables(spark, base_dir)))


def signals_frame(t: Tables) -> DataFrame:
    """Stand-in signals for every window, all columns."""
    return sg.signals_from_frame(fc.mean_frame(stored_prices(t), t.holidays()))


def signals_mean_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bias-boosted stand-in forecasts and buy / sell actions over all history."""
    return signals_frame(Tables(spark, base_dir)).select(*SIGNAL_COLUMNS)


def network_signals_frame(t: Tables, model: str = fc.DEFAULT_MODEL) -> DataFrame:
    """Network signals for every window, all columns."""
    frame = fc.lstm_frame(stored_prices(t), t.holidays(), t.model_weights(), model)
    return sg.signals_from_frame(frame)


def signal_backfill(spark: SparkSession, base_dir: str,
                    model: str = fc.DEFAULT_MODEL) -> DataFrame:
    """Bias-boosted network forecasts and actions over all history."""
    return network_signals_frame(Tables(spark, base_dir), model).select(
        "date", "company", "as_of", "model_predicted", "boosted_prediction", "action")


def point_in_time_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The signals each past run would have given with the prices known to it,
    beside those of the whole history."""
    t = Tables(spark, base_dir)
    return hindsight.point_in_time_signals(price_winners(t.bars(), t.companies(), t.holidays()), t.holidays())


def daily_signal_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buys, sells and companies per forecast day."""
    return sg.daily_signal_counts(signals_frame(Tables(spark, base_dir)))


def forecast_error_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company forecast-error summary."""
    return rs.forecast_error_report(signals_frame(Tables(spark, base_dir)))


def model_error_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each complete model's mean absolute error per company."""
    t = Tables(spark, base_dir)
    scored = fc.scored_by_every_model(stored_prices(t), t.holidays(), t.model_weights())
    err = F.when(F.col("next_date") == F.col("date"),
                 F.abs(F.col("next_open") - F.col("model_predicted")).cast(MONEY))
    return (scored.withColumn("_err", err)
            .groupBy("model_name", "company")
            .agg(F.count("*").alias("n_forecasts"),
                 F.count("_err").alias("n_settled"),
                 (F.sum("_err").cast("double") / F.count("_err").cast("double")).alias("mae")))


def signal_backfill_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bias-boosted forecasts and actions for every window, each company
    scored with its routed model (the default network otherwise)."""
    t = Tables(spark, base_dir)
    frame = fc.routed_frame(stored_prices(t), t.holidays(), t.model_weights(), t.model_routes(), companies=_names(t))
    return sg.signals_from_frame(frame).select(
        "date", "company", "as_of", "model_name", "model_predicted", "boosted_prediction",
        "action")
