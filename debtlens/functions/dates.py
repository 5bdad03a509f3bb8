"""Date and timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400
_MICROSECONDS_PER_HOUR = 3_600_000_000


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp. Midnight counts as the start of the new day."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / _MICROSECONDS_PER_HOUR
