"""Calendar dates and instants in UTC, whatever the session's time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(time: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    seconds = F.unix_seconds(F.col(time) if isinstance(time, str) else time)
    return F.date_from_unix_date(F.floor(seconds / 86_400).cast("int"))


def utc_week(time: Column | str) -> Column:
    """The Monday of a timestamp's UTC week."""
    return F.trunc(utc_date(time), "week")


def utc_time(text: str) -> Column:
    """A timestamp given in ISO form, taken as UTC unless it names a zone."""
    time = datetime.fromisoformat(text)
    return F.lit(time if time.tzinfo else time.replace(tzinfo=timezone.utc))
