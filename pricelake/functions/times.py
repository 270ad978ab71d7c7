"""Arithmetic on timezone-naive UTC timestamps.

Spark's ``timestamp_seconds``, ``date_trunc`` and ``date_format`` use the session time zone, which
shifts values and skips an hour when DST starts. These helpers are independent of that setting.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    day,
    expr,
    hour,
    lit,
    lpad,
    month,
    negative,
    pmod,
    timestamp_add,
    timestamp_diff,
    try_multiply,
    year,
)

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal for ``dt`` in UTC."""
    return expr(f"TIMESTAMP_NTZ'{as_utc(dt).isoformat(' ')}'")


def interval_literal(duration: timedelta) -> Column:
    """Return an ``INTERVAL`` literal for ``duration``."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECOND")


def from_epoch(epoch_time: Column | str, unit: timedelta = SECOND) -> Column:
    """Convert ``epoch_time``, measured in ``unit``, to a timestamp, or null on overflow."""
    micros = try_multiply(epoch_time, expr(f"{unit // MICROSECOND}L"))
    return timestamp_add("MICROSECOND", micros, timestamp_literal(EPOCH))


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert ``timestamp`` to microseconds since the epoch."""
    return timestamp_diff("MICROSECOND", timestamp_literal(EPOCH), timestamp)


def period_number(timestamp: Column | str, width: timedelta) -> Column:
    """Return the number of periods of length ``width`` since the epoch, rounded down."""
    micros = epoch_micros(timestamp)
    width_micros = lit(width // MICROSECOND)
    return call_function("div", micros - pmod(micros, width_micros), width_micros)


def period_start(timestamp: Column | str, width: timedelta) -> Column:
    """Floor ``timestamp`` to the start of its epoch-aligned period of length ``width``."""
    offset_micros = pmod(epoch_micros(timestamp), lit(width // MICROSECOND))
    return timestamp_add("MICROSECOND", negative(offset_micros), timestamp)


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` in ``unit``, including the fractional part."""
    return timestamp_diff("MICROSECOND", start, end) / (unit // MICROSECOND)


def hour_partition_columns(timestamp: Column | str) -> dict[str, Column]:
    """Return zero-padded ``year``, ``month``, ``day`` and ``hour`` partition columns."""
    partition_specs = {
        "year": (year, 4),
        "month": (month, 2),
        "day": (day, 2),
        "hour": (hour, 2),
    }
    return {
        name: lpad(extract(timestamp).cast("string"), width, "0")
        for name, (extract, width) in partition_specs.items()
    }
