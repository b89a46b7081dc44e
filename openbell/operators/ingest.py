"""Validation and insert-if-absent ingest of landed price bars.

A landed bar becomes a stored opening price when

* its open is non-null and finite, and rounds half up to cents (from its
  shortest decimal text) to an absolute value below 1e13;
* its ticker equals a registered ``companies.short_name`` exactly (case and
  spaces count; inactive companies count);
* the calendar day of its wall-clock ``date`` is a trading day.

Per (day, company) the valid bar that landed first (least ``landed_at``,
then least ``bar_id``) wins; the first write wins against stored rows too.
Invalid bars never take a key, and exact copies change nothing.

Scale notes.  The winner per key is a ``min`` of a struct, which Spark
aggregates map-side before the shuffle, so a ticker that several feeds send
many times (a hot key holding a large share of all rows) collapses to one row
per day before it crosses the network.  The holiday list is broadcast; the
company registry is joined with a plain equi-join so adaptive execution can
broadcast it when it is small and split skewed partitions when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openbell.functions.calendar import is_weekday, utc_day, utc_instant, wall_day
from openbell.functions.money import MONEY, is_finite, to_cents
from openbell.operators.calendar import holiday_days

PRICE_KEY = ["date", "company"]

# Rejection reasons, in the order they are checked.
REASONS = ("null_open", "bad_open", "out_of_range", "unknown_company", "not_trading_day")


def conform_bars(bars: DataFrame) -> DataFrame:
    """Raw bars coerced to stored types, nothing rejected.

    ``bar_id``, ``date`` (calendar day as written), ``open`` (cents, null when
    unusable), ``company`` (unchanged) and ``landed_at``; copies are kept.
    """
    return bars.select(
        "bar_id",
        wall_day(F.col("date")).alias("date"),
        to_cents(F.col("open")).alias("open"),
        "company",
        "landed_at",
        F.col("open").alias("raw_open"),
    )


def conform_bars_distinct(bars: DataFrame) -> DataFrame:
    """One conformed row per distinct ``bar_id`` (copies collapse)."""
    return (conform_bars(bars).dropDuplicates(["bar_id"])
            .select("bar_id", "date", "open", "company"))


def classify_bars(bars: DataFrame, companies: DataFrame, holidays: DataFrame) -> DataFrame:
    """Conformed bars with ``reason``: null for a valid bar, else the first
    rule it breaks."""
    conformed = conform_bars(bars)
    registered = companies.select(F.col("short_name").alias("_reg_name")).distinct()
    closed = F.broadcast(holiday_days(holidays).select(F.col("day").alias("_closed_day")))
    joined = (conformed
              .join(registered, conformed["company"] == registered["_reg_name"], "left")
              .join(closed, conformed["date"] == closed["_closed_day"], "left"))
    raw = F.col("raw_open")
    reason = (F.when(raw.isNull(), "null_open")
              .when(~is_finite(raw), "bad_open")
              .when(F.col("open").isNull(), "out_of_range")
              .when(F.col("_reg_name").isNull(), "unknown_company")
              .when(~is_weekday(F.col("date")) | F.col("_closed_day").isNotNull(),
                    "not_trading_day"))
    return joined.select("bar_id", "date", "open", "company", "landed_at",
                         reason.alias("reason"))


def valid_bars(bars: DataFrame, companies: DataFrame, holidays: DataFrame) -> DataFrame:
    """Bars that pass validation (copies kept): bar_id, date, open, company, landed_at."""
    return (classify_bars(bars, companies, holidays)
            .where(F.col("reason").isNull()).drop("reason"))


# bar_id shifted by 2**63 is non-negative and below 10**20.
_ID_SHIFT = "9223372036854775808"
_ID_SPAN = "100000000000000000000"


def landing_order(landed_at: Column, bar_id: Column) -> Column:
    """One ``decimal(38,0)`` whose order is that of (landed_at, bar_id).

    A single fixed-width ordering value keeps ``min_by``/``max_by`` in a
    hash aggregate with map-side partial aggregation; ordering by a struct
    would force a sort-based aggregate over every landed bar.
    """
    micros = F.unix_micros(landed_at).cast("decimal(20,0)")
    shifted_id = bar_id.cast("decimal(20,0)") + F.lit(_ID_SHIFT).cast("decimal(20,0)")
    return (micros * F.lit(_ID_SPAN).cast("decimal(21,0)") + shifted_id).cast("decimal(38,0)")


def first_landed(valid: DataFrame, key=PRICE_KEY) -> DataFrame:
    """Per key, the open of the first-landed bar, with its landing stamp.

    Returns ``key + [open, landed_at, bar_id]``.
    """
    order = landing_order(F.col("landed_at"), F.col("bar_id"))
    return (valid.withColumn("_order", order).groupBy(*key).agg(
        F.min_by("open", "_order").alias("open"),
        F.min_by("landed_at", "_order").alias("landed_at"),
        F.min_by("bar_id", "_order").alias("bar_id")))


def price_ingest(bars: DataFrame, companies: DataFrame, holidays: DataFrame) -> DataFrame:
    """The opening-price table: one row per (date, company) with a valid bar,
    holding the first-landed valid open (``date, company, open``)."""
    return first_landed(valid_bars(bars, companies, holidays)).select(
        "date", "company", F.col("open").cast(MONEY).alias("open"))


def price_winners(bars: DataFrame, companies: DataFrame, holidays: DataFrame) -> DataFrame:
    """Stored prices with the landing stamp of their winning bar
    (``date, company, open, landed_at, bar_id``)."""
    return first_landed(valid_bars(bars, companies, holidays))


def bar_quarantine(bars: DataFrame, companies: DataFrame, holidays: DataFrame) -> DataFrame:
    """Every distinct rejected bar with the first reason that applies."""
    return (classify_bars(bars, companies, holidays)
            .where(F.col("reason").isNotNull())
            .dropDuplicates(["bar_id"])
            .select("bar_id", "date", "company", "landed_at", "reason"))


def insert_if_absent(target: DataFrame, incoming: DataFrame, key=PRICE_KEY) -> DataFrame:
    """Rows of ``incoming`` whose key is not yet in ``target``.

    ``incoming`` must already hold one row per key (the winner of its
    batch); stored rows always win.
    """
    return incoming.join(target.select(*key), list(key), "left_anti")


def insert_new_prices(bars: DataFrame, companies: DataFrame, holidays: DataFrame,
                      cutoff="2024-01-01 00:00:00") -> DataFrame:
    """Append the bars landed at or after ``cutoff`` to the table built from
    the bars landed before it; returns the appended rows."""
    stamp = utc_instant(cutoff)
    before = bars.where(F.col("landed_at") < stamp)
    after = bars.where(F.col("landed_at") >= stamp)
    target = price_ingest(before, companies, holidays)
    incoming = price_ingest(after, companies, holidays)
    return insert_if_absent(target, incoming)


def orphan_companies(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Ticker strings in bars that match no registered company exactly, with
    how many distinct records carry them and their first and last day.

    The anti-join runs first, so only orphan records reach the shuffle that
    collapses copies by ``bar_id``.
    """
    registered = companies.select(F.col("short_name").alias("company")).distinct()
    orphans = (bars.where(F.col("company").isNotNull())
               .select("company", "bar_id", wall_day(F.col("date")).alias("day"))
               .join(registered, "company", "left_anti")
               .dropDuplicates(["bar_id"]))
    return orphans.groupBy("company").agg(
        F.count("*").alias("bars"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"))


def conflicting_bars(bars: DataFrame, companies: DataFrame, holidays: DataFrame) -> DataFrame:
    """Trading days on which feeds sent different valid opens for a company:
    valid bars, distinct opens, and the open ingest keeps (first landed)
    against the last landed one."""
    valid = (valid_bars(bars, companies, holidays).dropDuplicates(["bar_id"])
             .withColumn("_order", landing_order(F.col("landed_at"), F.col("bar_id"))))
    per_key = valid.groupBy("date", "company").agg(
        F.count("*").alias("n_bars"),
        F.count_distinct("open").alias("n_opens"),
        F.min_by("open", "_order").alias("kept_open"),
        F.max_by("open", "_order").alias("last_open"))
    return per_key.where(F.col("n_opens") >= 2).select(
        "date", "company", "n_bars", "n_opens", "kept_open", "last_open")


def lateness_days(day, landed_at):
    """Days from a bar's calendar day to the UTC day it landed."""
    return F.datediff(utc_day(landed_at), day).cast("int")


def late_bars(bars: DataFrame, companies: DataFrame, holidays: DataFrame,
              days: int = 3) -> DataFrame:
    """Per company with late valid bars: how many, the worst lateness, and
    how many stored prices came from a late first-landed bar."""
    valid = valid_bars(bars, companies, holidays)
    late = (valid.withColumn("_late", lateness_days(F.col("date"), F.col("landed_at")))
            .where(F.col("_late") > days)
            .dropDuplicates(["bar_id"])
            .groupBy("company").agg(F.count("*").alias("late_bars"),
                                    F.max("_late").cast("int").alias("max_days_late")))
    keys = (first_landed(valid)
            .where(lateness_days(F.col("date"), F.col("landed_at")) > days)
            .groupBy("company").agg(F.count("*").alias("late_keys")))
    return (late.join(keys, "company", "left")
            .select("company", "late_bars", "max_days_late",
                    F.coalesce("late_keys", F.lit(0)).cast("bigint").alias("late_keys")))
