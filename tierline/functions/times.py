"""UTC timestamp and date helpers that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_now() -> datetime:
    """Return the current UTC time. Jobs call this once and use the timestamp for all rows."""
    return datetime.now(UTC)


def epoch_period(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of ``timestamp`` in UTC."""
    return F.date_from_unix_date(epoch_period(timestamp, SECONDS_PER_DAY).cast("int"))
