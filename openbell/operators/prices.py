"""Reads over the stored opening-price table.

Every window here is partitioned by company and ordered by date.  After
ingest a company holds at most one row per trading day, so a window
partition is bounded by the trading days in its listing span (about 250 a
year) however large the data grows; the number of partitions grows with the
number of companies.  The lags, rolling bounds and row numbers share one
exchange and one sort.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from openbell.functions.money import MONEY, from_cents
from openbell.operators.calendar import mark_trading
from openbell.session import ship_by_value

WINDOW = 40


def by_company():
    return Window.partitionBy("company").orderBy("date")


def numbered_prices(prices: DataFrame) -> DataFrame:
    """Prices numbered 1.. per company in date order (``row_num``)."""
    return prices.select(
        F.row_number().over(by_company()).cast("bigint").alias("row_num"),
        "date", "open", "company")


def last_n_prices(prices: DataFrame, as_of="2024-12-31", n: int = WINDOW) -> DataFrame:
    """Each company's newest ``n`` prices dated on or before ``as_of``,
    ordered by company then date (oldest first)."""
    newest = Window.partitionBy("company").orderBy(F.col("date").desc())
    ranked = (prices.where(F.col("date") <= F.to_date(F.lit(str(as_of))))
              .withColumn("_rn", F.row_number().over(newest)))
    return (ranked.where(F.col("_rn") <= n)
            .select("date", "company", "open")
            .orderBy("company", "date"))


def latest_open(prices: DataFrame, as_of="2024-12-31") -> DataFrame:
    """Per company, the newest price on or before ``as_of`` (company, date, open)."""
    newest = F.max_by(F.struct("date", "open"), "date").alias("_n")
    return (prices.where(F.col("date") <= F.to_date(F.lit(str(as_of))))
            .groupBy("company").agg(newest)
            .select("company", "_n.date", "_n.open"))


def latest_open_pooled(prices: DataFrame, as_of="2024-12-31") -> DataFrame:
    """The single newest price over all companies (ties: least company).

    A top-1 over the whole table is answered by a global ``min`` of a
    struct, aggregated partially on every partition.
    """
    key = F.struct(
        (-F.unix_date("date")).alias("neg_day"),
        F.col("company").alias("company"),
        F.col("date").alias("date"),
        F.col("open").alias("open"))
    picked = (prices.where(F.col("date") <= F.to_date(F.lit(str(as_of))))
              .agg(F.min(key).alias("_p")))
    return (picked.where(F.col("_p").isNotNull())
            .select("_p.date", "_p.company", "_p.open"))


def price_range_by_company(prices: DataFrame) -> DataFrame:
    """Whole-history scaler fit: least and greatest open and the price count."""
    return prices.groupBy("company").agg(
        F.min("open").alias("lo"), F.max("open").alias("hi"),
        F.count("*").alias("n_prices"))


def rolling_minmax(prices: DataFrame, n: int = WINDOW) -> DataFrame:
    """Least and greatest open over each row's trailing ``n``-row window."""
    w = by_company().rowsBetween(-(n - 1), 0)
    return prices.select(
        "date", "company",
        F.count("*").over(w).cast("int").alias("window_rows"),
        F.min("open").over(w).alias("lo"),
        F.max("open").over(w).alias("hi"))


def lag_features(prices: DataFrame, n: int = WINDOW) -> DataFrame:
    """For every price with ``n - 1`` earlier rows, the ``n`` opens ending at
    it, newest first (``as_of, company, lags``).  Rows are counted, not days."""
    w = by_company().rowsBetween(-(n - 1), 0)
    windows = prices.select(
        F.col("date").alias("as_of"), "company",
        F.reverse(F.collect_list("open").over(w)).alias("lags"))
    return windows.where(F.size("lags") == n)


def python_partitions(df: DataFrame) -> int:
    """Partition count for stages that run Python over Arrow batches: the
    configured shuffle partitions, never fewer than the cluster's cores.
    Such stages are CPU-bound, so they are not left to adaptive coalescing,
    which sizes partitions by bytes and would starve the Python workers."""
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def series_frame(prices: DataFrame, n: int = WINDOW) -> DataFrame:
    """One pass over each company's series giving, for every price row:
    ``as_of`` (its date), ``company``, ``last_open`` (its open), ``_rows``
    and ``_sum`` over the trailing ``n``-row window, and the next stored row's
    ``next_date`` and ``next_open`` (which settle a forecast made on this
    row without another join).  All columns share one exchange and one sort."""
    w = by_company()
    frame = w.rowsBetween(-(n - 1), 0)
    return prices.select(
        F.col("date").alias("as_of"), "company", F.col("open").alias("last_open"),
        F.count("*").over(frame).alias("_rows"),
        F.sum("open").over(frame).alias("_sum"),
        F.lead("date").over(w).alias("next_date"),
        F.lead("open").over(w).alias("next_open"))


def scale_lags(frame: DataFrame, keep=()) -> DataFrame:
    """Min-max scale a ``lags`` array to floats in [0, 1] (``x``), with the
    bounds as doubles (``lo``, ``hi``); a constant window scales to zeros."""
    lo = F.array_min("lags")
    hi = F.array_max("lags")
    span = F.when(hi == lo, F.lit(1).cast(MONEY)).otherwise(hi - lo)
    framed = frame.select("as_of", "company", *keep, "lags",
                          lo.alias("_lo"), hi.alias("_hi"), span.alias("_span"))
    x = F.transform("lags", lambda v: ((v - F.col("_lo")).cast("double")
                                        / F.col("_span").cast("double")).cast("float"))
    return framed.select("as_of", "company", *keep, x.alias("x"),
                         F.col("_lo").cast("double").alias("lo"),
                         F.col("_hi").cast("double").alias("hi"))


def _scaled_series(series: pa.Table, n: int) -> pa.Table:
    """The scaled windows of one company, whose series has a row per trading day.
    Differences of cents are exact, so each value is the same as from decimals."""
    series = series.sort_by("date")
    day, cents = series["date"].combine_chunks(), series["cents"].to_numpy()
    count = max(len(cents) - n + 1, 0)
    lags = (np.lib.stride_tricks.sliding_window_view(cents, n)[:, ::-1] if count
            else np.empty((0, n), dtype=np.int64))
    lo, hi = lags.min(axis=1), lags.max(axis=1)
    span = np.where(hi == lo, 100, hi - lo) / 100
    x = ((lags - lo[:, None]) / 100 / span[:, None]).astype(np.float32)
    following = pa.array(np.arange(n, n + count), mask=np.arange(n, n + count) >= len(cents))
    return pa.table({
        "as_of": day[n - 1:], "company": series["company"][n - 1:], "last_cents": cents[n - 1:],
        "next_date": day.take(following), "next_cents": pa.array(cents).take(following),
        "x": pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * n, type=pa.int32()), x.ravel()),
        "lo": lo / 100, "hi": hi / 100})


def scaled_frame(prices: DataFrame, n: int = WINDOW) -> DataFrame:
    """Feature rows for every full window, carrying the run-day open and the
    next stored price (``as_of, company, last_open, next_date, next_open,
    x, lo, hi``), scaled as by ``scale_lags``.  Partitioned for the Python
    scoring that follows."""
    ship_by_value(sys.modules[__name__])
    cents = (F.col("open") * 100).cast("bigint").alias("cents")
    series = prices.select("date", "company", cents).repartition(python_partitions(prices), "company")
    windows = series.groupBy("company").applyInArrow(
        lambda rows: _scaled_series(rows, n),
        "as_of date, company string, last_cents bigint, next_date date, next_cents bigint, "
        "x array<float>, lo double, hi double")
    return windows.select("as_of", "company", from_cents(F.col("last_cents")).alias("last_open"), "next_date",
                          from_cents(F.col("next_cents")).alias("next_open"), "x", "lo", "hi")


def scaled_windows(prices: DataFrame, n: int = WINDOW) -> DataFrame:
    """The model's feature table: each full window min-max scaled to [0, 1],
    newest first, as floats, with the scaler bounds (``as_of, company, x,
    lo, hi``).  A constant window scales to zeros."""
    return scaled_frame(prices, n).select("as_of", "company", "x", "lo", "hi")


def history_newest_first(prices: DataFrame) -> DataFrame:
    """All prices, newest first, then company in binary order."""
    return prices.select("date", "company", "open").orderBy(
        F.col("date").desc(), F.col("company").asc())


def price_history_scan(prices: DataFrame, start="2023-01-01", end="2024-01-01",
                       companies=None) -> DataFrame:
    """Prices in ``[start, end)`` for the given tickers.

    ``companies`` is a list of tickers, a one-column DataFrame of them, or
    None for every stored company.  A DataFrame list is semi-joined, so the
    list may be as large as the registry.
    """
    rows = prices.where((F.col("date") >= F.to_date(F.lit(str(start))))
                        & (F.col("date") < F.to_date(F.lit(str(end)))))
    if companies is None:
        return rows.select("date", "company", "open")
    if isinstance(companies, DataFrame):
        wanted = companies.select(F.col(companies.columns[0]).alias("company")).distinct()
        return rows.join(wanted, "company", "left_semi").select("date", "company", "open")
    tickers = list(companies)
    if not tickers:
        return rows.where(F.lit(False)).select("date", "company", "open")
    return rows.where(F.col("company").isin(tickers)).select("date", "company", "open")


def _trading_days_between(prices: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per company, every trading day strictly inside its price span, as
    (company, day).  Bounded by the span's trading days per company."""
    spans = prices.groupBy("company").agg(F.min("date").alias("_first"),
                                          F.max("date").alias("_last"))
    inside = spans.where(F.datediff("_last", "_first") >= 2).select(
        "company",
        F.explode(F.sequence(F.date_add("_first", 1), F.date_sub("_last", 1))).alias("day"))
    return mark_trading(inside, "day", holidays).where("is_trading").select("company", "day")


def missing_price_days(prices: DataFrame, holidays: DataFrame) -> DataFrame:
    """Trading days strictly inside each company's span with no stored price."""
    inside = _trading_days_between(prices, holidays)
    stored = prices.select("company", F.col("date").alias("day"))
    return inside.join(stored, ["company", "day"], "left_anti")


def price_coverage(prices: DataFrame, companies: DataFrame, holidays: DataFrame,
                   n: int = WINDOW) -> DataFrame:
    """Per registered company: span, count, missing trading days inside the
    span and whether a full forecast window exists."""
    stats = prices.groupBy("company").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"),
        F.count("*").alias("n_prices"))
    missing = (missing_price_days(prices, holidays)
               .groupBy("company").agg(F.count("*").alias("n_missing")))
    reg = companies.select(F.col("short_name").alias("company"), "active")
    out = reg.join(stats, "company", "left").join(missing, "company", "left")
    n_prices = F.coalesce(F.col("n_prices"), F.lit(0)).cast("bigint")
    return out.select(
        "company", "active", "first_day", "last_day",
        n_prices.alias("n_prices"),
        F.coalesce(F.col("n_missing"), F.lit(0)).cast("bigint").alias("n_missing"),
        (n_prices >= n).alias("forecastable"))


def asof_backward(events: DataFrame, quotes: DataFrame, by: str, time_col: str,
                  value_cols: list[str], quote_time: str = "quote_time") -> DataFrame:
    """Backward as-of join: every ``events`` row with the newest ``quotes``
    row of the same ``by`` key whose ``time_col`` is on or before its own.

    Adds ``quote_time`` (the matched quote's time) and ``value_cols`` (null
    when there is none).  Both sides are stacked per key and ordered by time
    with quotes first on ties; the last quote seen is carried forward, so
    the match costs one shuffle by key and no range join.  A key's stack is
    bounded by its quotes and events (one quote per trading day here).
    ``value_cols`` must not be columns of ``events``.
    """
    quote_struct = F.struct(F.col(time_col).alias("_qt"),
                            *[F.col(c).alias(f"_q_{c}") for c in value_cols])
    ev_cols = events.columns
    evs = events.select(*[F.col(c) for c in ev_cols], F.lit(1).alias("_side"))
    qts = quotes.select(F.col(by), F.col(time_col), *[F.col(c) for c in value_cols],
                        F.lit(0).alias("_side"))
    stacked = evs.unionByName(qts, allowMissingColumns=True)
    upto = (Window.partitionBy(by).orderBy(time_col, "_side")
            .rowsBetween(Window.unboundedPreceding, 0))
    carried = stacked.withColumn(
        "_q", F.last(F.when(F.col("_side") == 0, quote_struct), ignorenulls=True).over(upto))
    return (carried.where(F.col("_side") == 1)
            .select(*ev_cols, F.col("_q._qt").alias(quote_time),
                    *[F.col(f"_q._q_{c}").alias(c) for c in value_cols]))
