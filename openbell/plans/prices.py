"""Calendar and price-table reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from openbell.operators import calendar as cal
from openbell.operators import prices as px
from openbell.plans.ingest import stored_prices
from openbell.sources.tables import Tables


def trading_calendar(spark: SparkSession, base_dir: str, start: str = "2019-01-01",
                     end: str = "2024-12-31") -> DataFrame:
    """Every calendar day with ISO weekday, trading flag and next trading day."""
    return cal.trading_calendar(Tables(spark, base_dir).holidays(), start, end)


def upcoming_holidays(spark: SparkSession, base_dir: str, start: str = "2019-01-01",
                      end: str = "2024-12-31", days: int = 4) -> DataFrame:
    """Per trading day, the listed holidays strictly within the next ``days`` days."""
    return cal.upcoming_holidays(Tables(spark, base_dir).holidays(), start, end, days)


def numbered_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored prices numbered per company in date order."""
    return px.numbered_prices(stored_prices(Tables(spark, base_dir)))


def last_40_prices(spark: SparkSession, base_dir: str, as_of: str = "2024-12-31",
                   n: int = 40) -> DataFrame:
    """Each company's newest ``n`` prices up to ``as_of``, oldest first."""
    return px.last_n_prices(stored_prices(Tables(spark, base_dir)), as_of, n)


def latest_open(spark: SparkSession, base_dir: str, as_of: str = "2024-12-31") -> DataFrame:
    """Per company, the newest stored price on or before ``as_of``."""
    return px.latest_open(stored_prices(Tables(spark, base_dir)), as_of)


def latest_open_pooled(spark: SparkSession, base_dir: str,
                       as_of: str = "2024-12-31") -> DataFrame:
    """The single newest stored price over all companies."""
    return px.latest_open_pooled(stored_prices(Tables(spark, base_dir)), as_of)


def price_range_by_company(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-history low, high and count per company."""
    return px.price_range_by_company(stored_prices(Tables(spark, base_dir)))


def rolling_minmax(spark: SparkSession, base_dir: str, n: int = 40) -> DataFrame:
    """Trailing ``n``-row low and high for every stored price."""
    return px.rolling_minmax(stored_prices(Tables(spark, base_dir)), n)


def lag_features(spark: SparkSession, base_dir: str, n: int = 40) -> DataFrame:
    """The ``n`` opens ending at every price with a full window, newest first."""
    return px.lag_features(stored_prices(Tables(spark, base_dir)), n)


def scaled_windows(spark: SparkSession, base_dir: str, n: int = 40) -> DataFrame:
    """The model's min-max scaled feature table."""
    return px.scaled_windows(stored_prices(Tables(spark, base_dir)), n)


def missing_price_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trading days inside each company's span with no stored price."""
    t = Tables(spark, base_dir)
    return px.missing_price_days(stored_prices(t), t.holidays())


def history_newest_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored prices, newest first."""
    return px.history_newest_first(stored_prices(Tables(spark, base_dir)))


def price_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per registered company: span, count, gaps and forecastability."""
    t = Tables(spark, base_dir)
    return px.price_coverage(stored_prices(t), t.companies(), t.holidays())
