"""Calendar attributes of wall-clock timestamps, as the time dimension numbers them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_attributes(ts: str = "rental_start_date", monday_first: bool = False) -> list[Column]:
    """The time dimension's columns for a timestamp column.

    ``weekday`` runs Sunday = 1 .. Saturday = 7 by default (Monday = 1 .. Sunday = 7
    with ``monday_first``).  ``week`` is the ISO-8601 week while ``year`` stays the
    calendar year, so 2012-01-01 is week 52 of year 2012.
    """
    c = F.col(ts)
    weekday = (F.weekday(c) + 1) if monday_first else F.dayofweek(c)
    return [
        c.alias(ts),
        F.hour(c).alias("hour"),
        F.dayofmonth(c).alias("day"),
        weekday.cast("int").alias("weekday"),
        F.weekofyear(c).alias("week"),
        F.month(c).alias("month"),
        F.year(c).alias("year"),
    ]


def start_date_parts(ts: str = "rental_start_date") -> dict[str, Column]:
    """Year, month and day of month of a journey start, as the fact table stores them."""
    c = F.col(ts)
    return {
        "rental_start_year": F.year(c),
        "rental_start_month": F.month(c),
        "rental_start_day": F.dayofmonth(c),
    }


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``, without a fraction."""
    return exact_seconds_between(later, earlier).cast("long")


def exact_seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Seconds with their fraction from ``earlier`` to ``later``.

    Subtracting wall-clock timestamps is free of time zones;
    ``timestamp_diff`` would put them into the session's zone first.
    """
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return (later - earlier).cast("interval second").cast("decimal(18,6)")


def ntz_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp, zone-free.

    Useful as a numeric sort key (for example to sort latest first).
    """
    c = F.col(c) if isinstance(c, str) else c
    seconds = exact_seconds_between(c, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return (seconds * 1_000_000).cast("long")
