"""Time arithmetic on epoch microseconds, so results are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. A naive datetime is assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a datetime to epoch microseconds."""
    duration = as_utc(value) - EPOCH if isinstance(value, datetime) else value
    return duration // MICROSECOND


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def floor_datetime(dt: datetime, step: timedelta) -> datetime:
    """Round ``dt`` down to a multiple of ``step``."""
    return EPOCH + (as_utc(dt) - EPOCH) // step * step


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal."""
    return F.timestamp_micros(F.lit(to_micros(dt)))


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def floor_timestamp(timestamp: Column | str, step: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``step``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, to_micros(step)))


def ceil_timestamp(timestamp: Column | str, step: timedelta) -> Column:
    """Round ``timestamp`` up to a multiple of ``step``."""
    return floor_timestamp(add_duration(timestamp, step - MICROSECOND), step)


def timestamp_sequence(
    start: Column | str, end: Column | str, step: timedelta
) -> Column:
    """Generate timestamps every ``step`` from ``start`` through ``end``; null if ``start > end``."""
    start_micros = F.unix_micros(start)
    end_micros = F.unix_micros(end)
    sequence = F.when(
        start_micros <= end_micros,
        F.sequence(start_micros, end_micros, F.lit(to_micros(step))),
    )
    return F.transform(sequence, lambda micros: F.timestamp_micros(micros))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in integer microseconds, which can be summed without rounding error."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return micros_between(start, end) / 1e6


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Format the UTC hour of ``timestamp``, for example ``2026-05-31T22``."""
    hour = F.pmod(F.floor(F.unix_seconds(timestamp) / HOUR.total_seconds()), 24)
    return F.concat(
        utc_date(timestamp).cast("string"),
        F.lit("T"),
        F.lpad(hour.cast("string"), 2, "0"),
    )


def utc_month(timestamp: Column | str) -> Column:
    """Format the UTC month of ``timestamp``, for example ``2026-05``."""
    return F.substring_index(utc_date(timestamp).cast("string"), "-", 2)
