"""Timestamp bucketing in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)


def to_microseconds(period: timedelta) -> int:
    """Convert a period to microseconds, the resolution of Spark timestamps."""
    return period // timedelta(microseconds=1)


def period_index(timestamp: Column, period: timedelta) -> Column:
    """Return the number of whole periods since the Unix epoch, negative for earlier timestamps."""
    epoch_micros = unix_micros(timestamp)
    period_micros = lit(to_microseconds(period))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def period_start(index: Column, period: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_micros(index.cast("bigint") * to_microseconds(period))


def utc_hour(timestamp: Column) -> Column:
    """Truncate the timestamp to the hour in UTC."""
    hour = timedelta(hours=1)
    return period_start(period_index(timestamp, hour), hour)


def utc_date(timestamp: Column) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))
