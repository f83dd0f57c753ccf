"""Conversions between wall-clock timestamps and epoch minutes, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 1440


def to_epoch_minutes(timestamp: Column) -> Column:
    """Convert a timestamp without a time zone to whole minutes since 1970-01-01."""
    days = F.unix_date(timestamp.cast("date")).cast("bigint")
    return (
        days * MINUTES_PER_DAY
        + F.hour(timestamp) * MINUTES_PER_HOUR
        + F.minute(timestamp)
    )


def from_epoch_minutes(epoch_minutes: Column) -> Column:
    """Convert minutes since 1970-01-01 to the ``timestamp_ntz`` at the start of that minute."""
    return (
        F.expr("timestamp_ntz '1970-01-01'")
        + F.expr("interval 1 minute") * epoch_minutes
    )
