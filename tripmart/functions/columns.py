"""Scalar column expressions shared by the layers and reports.

All of them are native Spark expressions, so they stay inside whole-stage
code generation and need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_shaped(hex32: Column) -> Column:
    """Lay 32 hex digits out as 8-4-4-4-12."""
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )


def keyed_uuid(namespace: str, natural: Column) -> Column:
    """A UUID-shaped surrogate key that depends only on the natural key.

    The same dimension row gets the same key on every run, so tables written
    before and after a restart still join.  Natural keys are rendered as text
    with ``cast``; callers pass integers, dates or strings, never floats.
    """
    return uuid_shaped(F.md5(F.concat(F.lit(namespace + "|"), natural.cast("string"))))


def clock_time(ts: Column) -> Column:
    """Zero-padded 24-hour ``HH:mm:ss`` of an instant, in the session time zone."""
    return F.date_format(ts, "HH:mm:ss")


def instant_of(date: Column, time: Column) -> Column:
    """Rebuild an instant from a date and an ``HH:mm:ss`` string."""
    return F.to_timestamp(F.concat_ws(" ", date.cast("string"), time), "yyyy-MM-dd HH:mm:ss")


def second_of_day(time: Column) -> Column:
    """Seconds since midnight of an ``HH:mm:ss`` string."""
    hours, minutes, seconds = (F.substring(time, at, 2).cast("long") for at in (1, 4, 7))
    return hours * 3600 + minutes * 60 + seconds


def duration_seconds(pickup_date: Column, pickup_time: Column, dropoff_date: Column, dropoff_time: Column) -> Column:
    """Signed whole seconds from pickup to dropoff, from split date/time columns (in UTC, where every day is equally long).

    Nothing is parsed as a timestamp: that takes longer than all else that reports do with a trip.
    """
    return F.datediff(dropoff_date, pickup_date).cast("long") * 86400 + second_of_day(dropoff_time) - second_of_day(pickup_time)


def cents(amount: Column) -> Column:
    """A stored amount in whole cents, rounded to the nearest cent.

    Float columns are widened to double first, so 10.3f counts as 1030.
    """
    return F.round(amount.cast("double") * 100).cast("long")


def month_start(date: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(date, "month")
