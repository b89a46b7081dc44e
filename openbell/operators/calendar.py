"""Exchange trading calendar.

A day trades when it falls Monday to Friday and is not listed as a holiday
(any listing counts, whatever its name; repeated listings change nothing).

The holiday list is a small published table whose size is bounded by the
years it covers, so it is broadcast.  The next trading day only depends on
holidays: beyond a week around the listed range it is simply the next
weekday.  ``next_trading_day`` therefore joins against a calendar built from
the holiday range alone (no pass over the data to find date bounds) and falls
back to the weekday rule outside it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from openbell.functions.calendar import is_weekday, iso_weekday, next_weekday

# Margin around the listed holidays inside which the calendar lookup is used.
_MARGIN_DAYS = 7


def holiday_days(holidays: DataFrame) -> DataFrame:
    """Distinct listed closing days (``day``)."""
    return holidays.select("day").where(F.col("day").isNotNull()).distinct()




def calendar_days(holidays: DataFrame, start, end) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive.

    ``start`` and ``end`` are dates (or ISO strings).  The result carries
    ``day``, ``weekday`` (ISO), ``is_trading``.
    """
    spark = holidays.sparkSession
    first, last = _as_date(start), _as_date(end)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(max(first, last)))).alias("day"))
    if last < first:
        days = days.where(F.lit(False))
    return mark_trading(days, "day", holidays)


def mark_trading(df: DataFrame, day_col: str, holidays: DataFrame,
                 out: str = "is_trading") -> DataFrame:
    """Add ``weekday`` and a trading flag for ``day_col``."""
    closed = F.broadcast(holiday_days(holidays).select(
        F.col("day").alias("_closed_day"), F.lit(True).alias("_closed")))
    joined = df.join(closed, df[day_col] == closed["_closed_day"], "left")
    cols = [df[c] for c in df.columns]
    return joined.select(
        *cols,
        iso_weekday(df[day_col]).alias("weekday"),
        (is_weekday(df[day_col]) & closed["_closed"].isNull()).alias(out))


def _holiday_window_calendar(holidays: DataFrame) -> DataFrame:
    """Calendar over the holiday range widened by a margin, with the next
    trading day of every day in it (``day``, ``next_trading_day``).

    Its size is bounded by the span of the published holiday list.
    """
    bounds = holiday_days(holidays).agg(
        F.date_sub(F.min("day"), _MARGIN_DAYS).alias("lo"),
        F.date_add(F.max("day"), _MARGIN_DAYS).alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    marked = mark_trading(days, "day", holidays)
    # Newest first, so the least later trading day is a running minimum.
    later = Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return marked.select(
        "day",
        F.min(F.when(F.col("is_trading"), F.col("day"))).over(later).alias("next_trading_day"))


def next_trading_day_lookup(holidays: DataFrame) -> DataFrame:
    """Small table ``(day, next_trading_day)`` valid inside the holiday range."""
    cal = _holiday_window_calendar(holidays)
    # The last margin days may lack a later trading day inside the window;
    # leave them to the weekday rule, which is exact past the last holiday.
    return cal.where(F.col("next_trading_day").isNotNull())


def with_next_trading_day(df: DataFrame, day_col: str, holidays: DataFrame,
                          out: str = "next_trading_day") -> DataFrame:
    """Add the least trading day strictly after ``day_col``."""
    lookup = F.broadcast(next_trading_day_lookup(holidays)
                         .select(F.col("day").alias("_ntd_day"),
                                 F.col("next_trading_day").alias("_ntd")))
    joined = df.join(lookup, df[day_col] == lookup["_ntd_day"], "left")
    return joined.select(
        *[df[c] for c in df.columns],
        F.coalesce(lookup["_ntd"], next_weekday(df[day_col])).alias(out))


def trading_calendar(holidays: DataFrame, start="2019-01-01", end="2024-12-31") -> DataFrame:
    """Every calendar day in ``[start, end]`` with its ISO weekday, whether
    the exchange trades, and the next trading day (holidays after ``end``
    still count)."""
    days = calendar_days(holidays, start, end)
    return with_next_trading_day(days, "day", holidays).select(
        "day", "weekday", "is_trading", "next_trading_day")


def trading_days(holidays: DataFrame, start, end) -> DataFrame:
    """Trading days in ``[start, end]`` (column ``day``)."""
    return calendar_days(holidays, start, end).where("is_trading").select("day")


def upcoming_holidays(holidays: DataFrame, start="2019-01-01", end="2024-12-31",
                      days: int = 4) -> DataFrame:
    """For each trading day ``d`` in the range, the distinct listed holidays
    ``h`` with ``d < h < d + days``.

    Both sides are bounded by the calendar span, so the range condition is
    answered by exploding each run day's short look-ahead into equi-join keys
    instead of a non-equi join.
    """
    runs = trading_days(holidays, start, end).withColumnRenamed("day", "run_day")
    # Days strictly between d and d + days: d + 1 .. d + days - 1 (none when days < 2).
    offsets = F.sequence(F.lit(1), F.lit(max(days - 1, 1)))
    ahead = runs.select(
        "run_day",
        F.explode(F.transform(F.filter(offsets, lambda k: k <= days - 1),
                              lambda k: F.date_add("run_day", k))).alias("holiday"))
    listed = F.broadcast(holiday_days(holidays).withColumnRenamed("day", "holiday"))
    return ahead.join(listed, "holiday", "left_semi").select("run_day", "holiday")


def _as_date(value):
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def weekday_filter(df: DataFrame, day_col: str) -> DataFrame:
    """Rows dated Monday to Friday (holidays are not considered)."""
    return df.where(is_weekday(F.col(day_col)))
