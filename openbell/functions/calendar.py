"""Calendar arithmetic on columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_weekday(day: Column) -> Column:
    """ISO weekday, 1 for Monday to 7 for Sunday.

    ``weekday`` counts Monday as 0; ``dayofweek`` would count Sunday as 1.
    """
    return (F.weekday(day) + 1).cast("int")


def is_weekday(day: Column) -> Column:
    return F.weekday(day) < 5


def next_weekday(day: Column) -> Column:
    """The least Monday-to-Friday day strictly after ``day``."""
    wd = F.weekday(day)
    return (F.when(wd == 4, F.date_add(day, 3))
            .when(wd == 5, F.date_add(day, 2))
            .otherwise(F.date_add(day, 1)))


def wall_day(ts_ntz: Column) -> Column:
    """Calendar day of a zone-less wall-clock timestamp, as written."""
    return F.to_date(ts_ntz)


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(micros_per_day)).cast("int"))


def utc_time(value=None) -> dt.datetime:
    """The instant of a UTC wall time such as ``"2024-01-01 00:00:00"`` (or of a
    ``datetime``); without one, the present."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc)
    stamp = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))
    return stamp if stamp.tzinfo else stamp.replace(tzinfo=dt.timezone.utc)


def utc_instant(value) -> Column:
    """A timestamp literal for a UTC wall time, independent of the session time zone."""
    return F.lit(utc_time(value))
