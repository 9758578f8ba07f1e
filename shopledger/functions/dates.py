"""Calendar helpers as column expressions."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(c) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def quarter_start(c) -> Column:
    """First day of the calendar quarter, as a date."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "quarter")


def utc_hour(ts) -> Column:
    """The timestamp truncated to its hour in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / 3600) * 3600)


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def as_utc(value) -> datetime:
    """A datetime in UTC from text or a datetime; without a zone it is read as UTC."""
    v = value if isinstance(value, datetime) else datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    return v.replace(tzinfo=timezone.utc) if v.tzinfo is None else v.astimezone(timezone.utc)


def utc_instant(value) -> Column:
    """A timestamp literal for an instant given as text or datetime, read as UTC when no
    zone is given (not in the session time zone)."""
    if isinstance(value, Column):
        return value
    since = as_utc(value) - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(since // timedelta(microseconds=1)))
