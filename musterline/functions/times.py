"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds, the unit of ``unix_micros``."""
    return duration // timedelta(microseconds=1)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide by a positive divisor, with full 64-bit integer precision."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_number(timestamp: str | Column, interval: timedelta) -> Column:
    """Return the number of whole ``interval`` periods from the Unix epoch to ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), to_micros(interval))


def utc_date(timestamp: str | Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        period_number(timestamp, timedelta(days=1)).cast("int")
    )


def utc_hour(timestamp: str | Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(period_number(timestamp, timedelta(hours=1)) * 3600)
