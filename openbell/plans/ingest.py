"""Price ingest jobs: validation, quarantine, insert-if-absent and reads of
the opening-price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openbell.operators import ingest as ing
from openbell.operators import prices as px
from openbell.sources.tables import Tables


def stored_prices(tables: Tables) -> DataFrame:
    """The opening-price table built from every landed bar."""
    return ing.price_ingest(tables.bars(), tables.companies(), tables.holidays())


def price_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One opening price per trading day and company, first landed valid bar winning."""
    return stored_prices(Tables(spark, base_dir))


def bar_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct rejected bar with the first reason that applies."""
    t = Tables(spark, base_dir)
    return ing.bar_quarantine(t.bars(), t.companies(), t.holidays())


def conform_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw bars coerced to stored types, one row per distinct bar_id."""
    return ing.conform_bars_distinct(Tables(spark, base_dir).bars())


def insert_new_prices(spark: SparkSession, base_dir: str,
                      cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    """Rows that bars landed at or after ``cutoff`` add to the table built
    from earlier bars."""
    t = Tables(spark, base_dir)
    return ing.insert_new_prices(t.bars(), t.companies(), t.holidays(), cutoff)


def price_history_scan(spark: SparkSession, base_dir: str, start: str = "2023-01-01",
                       end: str = "2024-01-01", companies=None) -> DataFrame:
    """Stored prices in ``[start, end)`` for a list of tickers (default: the registry)."""
    t = Tables(spark, base_dir)
    wanted = t.companies().select("short_name") if companies is None else companies
    return px.price_history_scan(stored_prices(t), start, end, wanted)


def company_scan(spark: SparkSession, base_dir: str, active_only: bool = False) -> DataFrame:
    """The company registry, inactive companies included unless asked otherwise."""
    rows = Tables(spark, base_dir).companies().select("short_name", "name", "active")
    return rows.where(F.col("active")) if active_only else rows


def orphan_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticker strings in bars that match no registered company."""
    t = Tables(spark, base_dir)
    return ing.orphan_companies(t.bars(), t.companies())


def conflicting_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which feeds disagree about a company's valid open."""
    t = Tables(spark, base_dir)
    return ing.conflicting_bars(t.bars(), t.companies(), t.holidays())


def late_bars(spark: SparkSession, base_dir: str, days: int = 3) -> DataFrame:
    """Late arrival of valid bars per company."""
    t = Tables(spark, base_dir)
    return ing.late_bars(t.bars(), t.companies(), t.holidays(), days)
