"""Calendar helpers on UTC timestamps and dates.

Days and months are computed from epoch seconds, so the results are UTC
calendar values whatever the session time zone is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The value an unknown lifecycle time is filled with in the order fact.
EPOCH = _dt.datetime(1970, 1, 1, 0, 0, 0)
_SECONDS_PER_DAY = 86400


def epoch_timestamp() -> Column:
    """1970-01-01 00:00:00 UTC."""
    return F.timestamp_seconds(F.lit(0))


def fill_epoch(ts: Column) -> Column:
    """The timestamp, or 1970-01-01 00:00:00 UTC when it is NULL."""
    return F.coalesce(ts, epoch_timestamp())


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_seconds(ts) / F.lit(_SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_start(day: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(day, "month")


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return month_start(utc_date(ts))


def date_to_timestamp(day: Column) -> Column:
    """Midnight UTC of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(_SECONDS_PER_DAY))


def months_between_starts(first: Column, later: Column) -> Column:
    """Whole calendar months from one month to another (both dates)."""
    return ((F.year(later) - F.year(first)) * 12 + (F.month(later) - F.month(first))).cast("long")


# DuckDB twins ---------------------------------------------------------------


def fill_epoch_sql(expr: str) -> str:
    return f"coalesce({expr}, TIMESTAMP '1970-01-01 00:00:00')"
