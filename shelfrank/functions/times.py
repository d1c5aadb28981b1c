"""Conversions to and from epoch milliseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    floor,
    lit,
    try_multiply,
    unix_millis,
    when,
)

from shelfrank.functions.text import as_integer
from shelfrank.settings import SECOND_MS, SHOP_TIME_ZONE

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_DATE_AND_HOUR = r"\A(?!0000)\d{4}-\d\d?-\d\d? \d\d?\z"
# Epoch values below this limit are interpreted as seconds, all others as milliseconds.
_EPOCH_SECONDS_LIMIT = 10_000_000_000


def epoch_ms(utc_time: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` in UTC to epoch milliseconds, rounding down."""
    seconds = (utc_time - expr(_EPOCH)).cast("decimal(18,6)")
    return floor(seconds * SECOND_MS).cast("long")


def utc_timestamp(timestamp_ms: Column) -> Column:
    """Convert epoch milliseconds to a ``TIMESTAMP_NTZ`` in UTC. Inverse of :func:`epoch_ms`."""
    return expr(_EPOCH) + expr("INTERVAL '0.001' SECOND") * timestamp_ms


def period_index(timestamp_ms: Column, period_ms: Column | int) -> Column:
    """Return the index since the epoch of the period containing a timestamp, using exact floor division."""
    period = lit(period_ms)
    return call_function("div", timestamp_ms, period) - (
        timestamp_ms % period < 0
    ).cast("long")


def parse_event_time(text: Column, zone: str = SHOP_TIME_ZONE) -> Column:
    """Parse ``YYYY-MM-DD HH`` in ``zone``, epoch seconds or epoch milliseconds. Return null for any other format."""
    from_date_hour = unix_millis(
        concat(text, lit(f":00:00 {zone}")).try_cast("timestamp_ltz")
    )
    epoch = as_integer(text, "long")
    from_epoch = when(
        epoch < _EPOCH_SECONDS_LIMIT, try_multiply(epoch, lit(SECOND_MS))
    ).otherwise(epoch)
    return when(text.rlike(_DATE_AND_HOUR), from_date_hour).otherwise(from_epoch)
