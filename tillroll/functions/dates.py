"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of the years 1 to 9999.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def from_epoch_ms(ms: Column) -> Column:
    """Epoch milliseconds to a zoneless timestamp on the UTC clock; NULL
    outside the years 1 to 9999."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(ms.between(FIRST_MS, LAST_MS), F.timestamp_add("MILLISECOND", ms, epoch))


def month_start(c: Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(c.cast("date"), "month")


def shift_months(ts: Column, n: int) -> Column:
    """Shift a timestamp by whole calendar months, keeping the time of day and
    clamping the day to the month's end (Aug 31 minus 6 months is Feb 28)."""
    return F.timestamp_add("MONTH", F.lit(n), ts)


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (both month starts);
    negative when ``later`` is earlier."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant (a zoned timestamp) on the UTC clock,
    whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
